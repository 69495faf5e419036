"""Synthetic warehouse data small enough to verify by hand. 2024-01-15 is a Monday."""

BOX_SCANS = [
    ("N1", "A", "B", "ana", "2024-01-15 08:00"),
    ("N1", "A", "B", "ana", "2024-01-15 08:00"),  # exact duplicate
    (
        "N1",
        "A",
        "B",
        "ANA",
        "2024-01-15 08:00",
    ),  # distinct: deduplication is case-sensitive
    ("N2", "A", "B", "ANA", "2024-01-15 18:59:59"),
    ("N3", "A", "B", "ANA", "2024-01-15 19:00"),  # after the shift
    ("N4", "0", "B", "ANA", "2024-01-15 09:00"),  # placeholder origin location
    ("N5", "A", "A", "ANA", "2024-01-15 09:00"),  # same origin and destination
    ("N6", None, "B", "ANA", "2024-01-15 09:00"),
    (
        "N6",
        None,
        "B",
        "ANA",
        "2024-01-15 09:00",
    ),  # not deduplicated, but neither row is counted
    (
        "N7",
        "A",
        "0",
        "ANA",
        "2024-01-15 09:00",
    ),  # location 0 is only invalid as an origin
    ("N8", "A", "B", "CARO", "2024-01-15 09:00"),  # pending worker
    ("N9", "A", "B", "nuevo", "2024-01-15 09:00"),  # unknown username
    ("N10", "A", "B", "ANA", "2024-01-20 00:30"),  # a day with zero shift hours
    ("N11", "A", "B", "ANA", "2024-01-21 09:00"),  # a day without a schedule
    ("N12", "A", "B", "", "2024-01-15 09:00"),
    ("N13", "A", "B", "Anita", "2024-01-15 09:00"),  # aliases do not apply to scans
]
DEST_SCANS = [
    ("N20", "A", "B", "beto", "2024-01-15 09:00"),
    ("N21", "A", "B", "BETO", "2024-01-19 09:00"),
    ("N22", "A", "B", "NUEVO", "2024-01-15 09:00"),
    (
        "N23",
        "A",
        "A",
        "otro",
        "2024-01-15 23:00",
    ),  # not counted, but the login is still detected
    ("N24", "A", "B", "DINO", "2024-01-15 09:00"),  # inactive worker
    ("N25", "A", "B", "BETO", "2024-12-30 09:00"),  # ISO week 1
]
LOG_LINES = [
    ("2024-01-15", "OUT", "ACME", 10, "anita", "ROBERTO"),  # ANA 10
    ("2024-01-15", "out", "Easy", 5, "ANA", "roberto"),  # ANA 10 and BETO 10
    ("2024-01-15", "IN", "EASY", 7, "ANA", "BETO"),  # BETO 7: inbound is never doubled
    ("2024-01-15", "OUT ", "ACME", 8, "ANA", "BETO"),  # whitespace is not trimmed
    ("2024-01-15", "OUT", "ACME", 9, "NADIE", None),
    ("2024-01-16", "OUT", "EASY", 3, "ANA", "Anita"),  # ANA in both roles: 12
    ("2024-01-16", "OUT", None, 4, "BETO", "ANA"),
    ("2024-01-17", "IN", "ACME", None, None, "BETO"),  # produces a row with zero counts
]
SHIFT_HOURS = {1: "9.00", 2: "9.00", 3: "9.00", 4: "9.00", 5: "8.50", 6: "0.00"}


def scan_rows(scans: list[tuple], first_id: int = 1) -> list[dict]:
    """Convert (lpn, from_loc, to_loc, username, moved_at) tuples to rows with sequential IDs."""
    column_names = ("lpn", "from_loc", "to_loc", "username", "moved_at")
    return [
        dict(
            zip(column_names, scan), scan_id=scan_id, load_id=1, loaded_at="2025-01-01"
        )
        for scan_id, scan in enumerate(scans, first_id)
    ]


def example_tables() -> dict[str, list]:
    statuses = {
        "ANA": "active",
        "Beto": "active",
        "CARO": "pending",
        "DINO": "inactive",
    }
    return {
        "box_moves": scan_rows(BOX_SCANS),
        "dest_moves": scan_rows(DEST_SCANS),
        "manual_log": LOG_LINES,
        "workers": [
            {
                "username": name,
                "full_name": name.title(),
                "factor": "0.70",
                "status": status,
            }
            for name, status in statuses.items()
        ],
        "worker_aliases": [("Anita", "ANA"), ("ROBERTO", "Beto")],
        "shift_schedule": [
            (day, day, "day", hours, "0.85") for day, hours in SHIFT_HOURS.items()
        ],
    }


def export_row(load_id: int, kind: str, *lines: str) -> dict:
    """Build an ``export_files`` row whose CSV text is a header followed by the given lines."""
    return {
        "load_id": load_id,
        "kind": kind,
        "file_name": f"{kind}.csv",
        "loaded_by": "desk",
        "loaded_at": "2025-01-02 08:00",
        "csv_text": "\n".join(["header", *lines]),
    }
