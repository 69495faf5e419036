"""Business rules and constants for the warehouse."""

from dataclasses import dataclass

BOX = "box"
DEST = "dest"
SCAN_KINDS = (BOX, DEST)

PENDING = "pending"
ACTIVE = "active"
INACTIVE = "inactive"
STATUSES = (PENDING, ACTIVE, INACTIVE)


@dataclass(frozen=True)
class Rules:
    """Credit eligibility rules and bonus rates. Pass a modified copy to configure another site.

    Attributes:
        last_shift_hour: Scans count from midnight through the end of this hour.
        unplaced_location: Source location of a label that has not been put away yet.
        special_client: Upper-cased client whose shipments are split and never scanned out.
        special_client_factor: Multiplier for that client's outbound pallets.
        time_zone: Time zone used to determine the current date at the warehouse.
        period_start_day: Day of the month, 1 to 28, on which a bonus period starts.
        pallet_tiers: Ascending pairs of (maximum billed pallets, rate per pallet).
        top_pallet_rate: Rate per pallet above the last tier.
    """

    last_shift_hour: int = 18
    unplaced_location: str = "0"
    special_client: str | None = "EASY"
    special_client_factor: int = 2
    time_zone: str = "America/Santiago"
    period_start_day: int = 16
    pallet_tiers: tuple[tuple[int, int], ...] = (
        (15_000, 75),
        (25_000, 85),
        (30_000, 115),
    )
    top_pallet_rate: int = 125

    def __post_init__(self) -> None:
        if not 1 <= self.period_start_day <= 28:
            raise ValueError("period_start_day must be a day that every month has")
        if list(self.pallet_tiers) != sorted(self.pallet_tiers):
            raise ValueError("pallet_tiers must be in ascending order")


RULES = Rules()
