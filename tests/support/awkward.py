"""Generate small random input tables with many ties, nulls, duplicates and boundary values.

All names, national IDs and malformed CSV lines are synthetic. Values are sampled from small
sets to force frequent key collisions.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

from floorstats.sources.schemas import EXPORT_FIELDS

WORKERS = [
    "ANA",
    "Beto",
    "CARO",
    "DINO",
    "ÑUÑO",
    "EVA ",
    "",
    "ZOE",
    "ZOA",
    "Ｚ",
    "𝒵",
    "LUZ",
    "MAX",
]
UNKNOWN_USERNAMES = ["nuevo", "OTRO", "EVA", "ñandú", "X1", "X2", "X3", "X4"]
LOGINS = [*WORKERS, *UNKNOWN_USERNAMES, "ana", "BETO", "ñuño", *["ANA"] * 10, None]
ALIASES = [
    "Anita",
    "ANITA",
    "anita",
    "ROBERTO",
    "ZOE",
    "ZOA",
    "LUZ",
    "max",
    "DINO",
    "ANA PÉREZ",
]
ALIAS_TARGETS = ["ANA", "Beto", "ZOE", "ZOA", "LUZ", "MAX"]
TYPED_NAMES = [
    *LOGINS,
    *ALIASES,
    "AN",
    "NAA",
    "ÑUNO",
    "ZO",
    "𝒵𝒵",
    "BETOOO",
    "no sé " * 40,
]
CSV_EDGE_CASES = ['Luz "la", B', " x ", "a\nb", "a\r\nb", "a\rb", "\\", "#1", ""]
FULL_NAMES = ["Ana Pérez", "ana pérez", *CSV_EDGE_CASES, None]
ROLES = ["RECEIVER", "FORKLIFT", "receiver", "", None]
CLIENTS = ["EASY", "Easy", "EASY ", "ACME", "acme", "", None]
LOCATIONS = ["A", "A", "A", "B", "B", "B", "C", "a", "0", "", None]
PRODUCTS = ["p", "P", 'tube 2", grey', " ", "\\", "q" * 5_000, None]
STATUSES = ["active", "active", "active", "pending", "inactive"]
FACTORS = ["0.69", "0.70", "1.00", "1.01", "-0.50", None]
# Purge cutoffs, period, year and date range boundaries, and DST transitions in Santiago.
DAYS = [
    date.fromisoformat(day) + timedelta(offset)
    for day in (
        "2024-09-08",
        "2024-11-16",
        "2024-12-01",
        "2024-12-31",
        "2025-02-24",
        "2025-03-01",
        "2025-03-05",
        "2025-03-10",
        "2025-03-17",
        "2025-04-06",
        "2025-04-11",
        "2025-04-15",
        "2025-04-26",
    )
    for offset in (-1, 0, 1)
]
TIMES = [
    time.fromisoformat(time_str)
    for time_str in (
        "00:00",
        "00:00",
        "00:30",
        "01:00:00.000001",
        "08:00",
        "08:00:01",
        "08:05",
        "08:10",
        "08:20:00.000001",
        "08:50:00.000001",
        "18:59:59.999999",
        "19:00",
        "23:30",
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with only the unique and not-null constraints the jobs rely on."""
    return _Generator(seed).tables()


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def moment(self, days=DAYS) -> datetime:
        return datetime.combine(self.pick(*days), self.pick(*TIMES))

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-20, 3 * count), count)

    def tables(self) -> dict[str, list[dict]]:
        scans = {kind: self.scans(kind) for kind in EXPORT_FIELDS}
        return {
            "box_moves": scans["box"],
            "dest_moves": scans["dest"],
            "export_files": [self.export(load_id, scans) for load_id in self.ids(14)],
            "manual_log": self.repeated([self.log_line() for _ in range(400)]),
            "workers": [self.worker(index, name) for index, name in enumerate(WORKERS)],
            "worker_aliases": [
                {"alias_name": name, "username": self.pick(*ALIAS_TARGETS)}
                for name in ALIASES
            ],
            "shift_schedule": [self.shift(schedule_id) for schedule_id in self.ids(10)],
            "worker_edits": self.edits(70, self.worker_edit),
            "staff_edits": self.edits(60, self.staff_edit),
            "evaluation_edits": self.edits(250, self.evaluation_edit),
            "pool_edits": self.edits(30, self.pool_edit),
            "note_edits": self.edits(150, self.note_edit),
            "absence_edits": self.edits(120, self.absence_edit),
            "schedule_edits": self.edits(25, self.schedule_edit),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def move(self, days=DAYS) -> dict:
        day_index = self.random.randrange(len(days))
        return {
            "lpn": self.pick(
                f"L{day_index}",
                f"L{day_index}",
                f"l{day_index}",
                "NOLABEL",
                "NOLABEL",
                "",
                None,
            ),
            "from_loc": self.pick(*LOCATIONS),
            "to_loc": self.pick(*LOCATIONS),
            "username": self.pick(*LOGINS),
            "moved_at": self.pick(
                *[self.moment(days[day_index : day_index + 2])] * 20, None
            ),
        }

    def described(self, move: dict, kind: str) -> dict:
        product_fields = {
            "product": self.pick(*PRODUCTS),
            "product_owner": self.pick(*CLIENTS),
        }
        return (
            move
            | product_fields
            | ({"qa_mark": self.pick("OK", None)} if kind == "box" else {})
        )

    def scans(self, kind: str) -> list[dict]:
        moves = self.repeated(self.repeated([self.move() for _ in range(1_200)]))
        return [
            self.described(move, kind)
            | {
                "scan_id": scan_id,
                "load_id": self.random.randrange(9),
                "loaded_at": self.moment(),
            }
            for scan_id, move in zip(self.ids(len(moves)), moves)
        ]

    def export(self, load_id: int, scans: dict[str, list[dict]]) -> dict:
        kind = self.pick(*["box", "dest"] * 4, "BOX", "", "ñ/=%")
        schema_kind = kind if kind in scans else "box"
        header = ",".join(EXPORT_FIELDS[schema_kind])
        # Use a fixed seed so that the same new scans appear in multiple files.
        fixed_seed_generator = _Generator(0)
        moves = scans[schema_kind][:40] + [
            fixed_seed_generator.move(DAYS[2:]) for _ in range(80)
        ]
        lines = [self.csv_line(self.pick(*moves), schema_kind) for _ in range(60)]
        lines += ["", " ", ",,,,,,", '"","",,,,,,', header, "#total: 60"]
        self.random.shuffle(lines)
        text = self.pick("\n", "\r\n").join(
            [self.pick(header, "\ufeff" + header, ""), *lines]
        )
        return {
            "load_id": load_id,
            "kind": kind,
            "file_name": self.pick("export (1).csv", 'a/"ñ"\n.csv', ""),
            "loaded_by": self.pick("desk", "", None),
            "loaded_at": self.moment(DAYS[1:2]),
            "csv_text": self.pick(*[text] * 4, *[text + "\n"] * 4, header, "", None),
        }

    def csv_line(self, move: dict, kind: str) -> str:
        scan = self.described(move, kind)
        invalid_timestamp = self.pick(
            "2025-02-30 08:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 08:00:60",
            "2025-3-1 08:00:00",
            "2025-03-01T08:00:00",
            "2025-03-01 08:00:00 ",
            "2025-03-01",
        )
        scan = self.pick(*[scan] * 9, scan | {"moved_at": invalid_timestamp})
        fields = [scan[name] for name in EXPORT_FIELDS[kind]]
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer.writerow(
            self.pick(*[fields] * 15, fields[:-1], [*fields, ""], [*fields, "x"])
        )
        return buffer.getvalue().removesuffix("\r\n")

    def log_line(self) -> dict:
        return {
            "work_day": self.pick(
                *DAYS, None, None, date(2025, 12, 31), date(2026, 1, 1)
            ),
            "flow": self.pick("IN", "in", "OUT", "OUT", "Out", "OUT ", "MOVE", None),
            "client": self.pick(*CLIENTS),
            "pallets": self.pick(0, 1, 2, 3, 23, -40, None),
            "received_by": self.pick(*TYPED_NAMES),
            "dispatched_by": self.pick(*TYPED_NAMES),
        }

    def worker_details(self) -> dict:
        return {
            "full_name": self.pick(*FULL_NAMES),
            "job_role": self.pick("RECEIVER", *ROLES),
            "equipment": self.pick("SINGLE", "SINGLE", None),
            "factor": self.pick(*["1.00"] * 6, *FACTORS),
        }

    def worker(self, index: int, username: str) -> dict:
        return self.worker_details() | {
            "username": username,
            "national_id": self.pick(f"ZZ-{index}", None),
            "active_flag": self.pick(True, False, None),
            "status": self.pick("active", *STATUSES),
        }

    def shift(self, schedule_id: int) -> dict:
        return {
            "schedule_id": schedule_id,
            "iso_weekday": self.random.randint(1, 7),
            "day_name": "day",
            "shift_hours": self.pick(
                "8.50", "8.00", "40.00", "8.00", "0.00", "-1.00", "0.01"
            ),
            "effectiveness": self.pick("0.85", "1.00", "0.40"),
        }

    def edits(self, count: int, make_edit) -> list[dict]:
        timestamps = [self.moment() for _ in range(12)]
        return self.repeated(
            [
                {"edit_id": n, "edited_at": self.pick(*timestamps)} | make_edit()
                for n in self.ids(count)
            ]
        )

    def edit_kind(self) -> str | None:
        return self.pick(*["save"] * 6, "delete", "delete", "SAVE", None)

    def period(self) -> dict:
        return {
            "bonus_year": self.pick(2024, *[2025] * 6, None),
            "bonus_month": self.pick(2, 2, 3, 3, 4, 12, 0, 13, None),
        }

    def worker_edit(self) -> dict:
        decisions = "accept", "accept", "reject"
        return self.worker_details() | {
            "edit_kind": self.pick(self.edit_kind(), self.edit_kind(), *decisions),
            "username": self.pick(*LOGINS),
            "national_id": self.pick("ZZ-1", "ZZ-2", "", None),
            "status": self.pick(*STATUSES, "Active", None),
        }

    def staff_edit(self) -> dict:
        return {
            "edit_kind": self.edit_kind(),
            "staff_id": self.pick(*range(-1, 10), None, None, None),
            "national_id": self.pick("ZZ-1", "ZZ-2", "", None),
            "full_name": self.pick(*FULL_NAMES),
            "cost_center": self.pick("north", None),
            "pool_share": self.pick(
                "0.090909", "0.000005", "1.000001", "-0.500000", None
            ),
            "active_flag": self.pick(True, True, True, False, None),
        }

    def evaluation_edit(self) -> dict:
        return self.period() | {
            "staff_id": self.pick(*range(-1, 13), 99, None),
            "compliance": self.pick(*FACTORS),
            "deduction": self.pick("5000.00", "9999999999.99", "-0.01", None),
            "gift_eligible": self.pick(True, False, None),
            "gift": self.pick("20000.00", None),
        }

    def pool_edit(self) -> dict:
        boundary_values = [
            threshold + offset
            for threshold in (15_000, 25_000, 30_000)
            for offset in (0, 1)
        ]
        return self.period() | {
            "billed_pallets": self.pick(*boundary_values, 0, -7, 2**31 - 1, None)
        }

    def note_edit(self) -> dict:
        return {
            "edit_kind": self.edit_kind(),
            "work_day": self.pick(*DAYS[5:25], None),
            "note": self.pick(*FULL_NAMES),
            "author": self.pick("lead", None),
        }

    def absence_edit(self) -> dict:
        absence_fields = {
            "username": self.pick(*LOGINS),
            "absent": self.pick(True, False, None),
        }
        return self.period() | absence_fields

    def schedule_edit(self) -> dict:
        return {
            "edit_kind": self.edit_kind(),
            "iso_weekday": self.pick(*range(9), None),
            "shift_hours": self.pick("8.50", "7.00", "99.99", "0.00", "-1.00", None),
            "effectiveness": self.pick("0.40", "1.00", "10.01", None),
        }
