"""Explicit schemas for the input tables. Schema inference is never used."""

from floorstats.rules import BOX, DEST

# Scanner export fields, in file column order.
_SCAN_FIELDS = (
    "lpn",
    "product",
    "product_owner",
    "to_loc",
    "from_loc",
    "moved_at",
    "username",
)
EXPORT_FIELDS = {BOX: (*_SCAN_FIELDS, "qa_mark"), DEST: _SCAN_FIELDS}

_SCAN = """scan_id bigint, lpn string, product string, product_owner string, to_loc string,
    from_loc string, moved_at timestamp_ntz, username string"""
_ARRIVAL = "load_week string, load_id bigint, loaded_at timestamp_ntz"
_EDIT = "edit_id bigint, edited_at timestamp_ntz"
_WORKER = """username string, national_id string, full_name string, job_role string,
    equipment string, factor decimal(3,2)"""

STAFF_MEMBER = """staff_id bigint, national_id string, full_name string, business_unit string,
    cost_center string, job_role string, pool_share decimal(7,6), active_flag boolean"""
RECEIPT = "load_id bigint, kind string, file_name string, loaded_by string, loaded_at timestamp_ntz"

INPUTS = {
    "box_moves": f"{_SCAN}, qa_mark string, {_ARRIVAL}",
    "dest_moves": f"{_SCAN}, {_ARRIVAL}",
    "export_files": f"{RECEIPT}, csv_text string",
    "manual_log": """work_day date, flow string, client string, pallets int, received_by string,
        dispatched_by string""",
    "workers": f"{_WORKER}, active_flag boolean, status string",
    "worker_aliases": "alias_name string, username string",
    "shift_schedule": """schedule_id bigint, iso_weekday int, day_name string,
        shift_hours decimal(4,2), effectiveness decimal(4,2)""",
    "worker_edits": f"{_EDIT}, edit_kind string, {_WORKER}, status string",
    "staff_edits": f"{_EDIT}, edit_kind string, {STAFF_MEMBER}",
    "evaluation_edits": f"""{_EDIT}, staff_id bigint, bonus_year int, bonus_month int,
        compliance decimal(3,2), deduction decimal(12,2), gift_eligible boolean,
        gift decimal(12,2)""",
    "pool_edits": f"{_EDIT}, bonus_year int, bonus_month int, billed_pallets int",
    "note_edits": f"{_EDIT}, edit_kind string, work_day date, note string, author string",
    "absence_edits": f"{_EDIT}, username string, bonus_year int, bonus_month int, absent boolean",
    "schedule_edits": f"""{_EDIT}, edit_kind string, iso_weekday int, shift_hours decimal(4,2),
        effectiveness decimal(4,2)""",
}
EXACT_LOG = INPUTS["manual_log"].replace("pallets int", "pallets decimal(18,2)")
FORMS = tuple(table for table in INPUTS if table.endswith("_edits"))

# Default values for columns missing entirely from an extract. Other missing columns are null.
DEFAULTS = {
    "workers": {"factor": "1.00", "active_flag": True, "status": "active"},
    "shift_schedule": {"effectiveness": "0.85"},
    "staff_edits": {"pool_share": 0, "active_flag": True},
    "evaluation_edits": {
        "compliance": "1.00",
        "deduction": 0,
        "gift_eligible": True,
        "gift": 0,
    },
    "pool_edits": {"billed_pallets": 0},
}
