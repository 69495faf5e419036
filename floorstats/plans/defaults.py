"""Default dates and timestamps for the predefined queries."""

from datetime import UTC, date, datetime

LAST_SCAN_DAY = date(2025, 4, 15)
UPLOAD_DAY = date(2025, 4, 26)
PURGE_CUTOFF = date(2024, 11, 16)
REPORT_START = date(2024, 12, 1)
REPORT_END = date(2025, 2, 28)
FORECAST_START = date(2025, 3, 19)
STREAM_CLOCK = datetime(2025, 4, 16, 12, 0, tzinfo=UTC)
PUTAWAY_CHECK = datetime(2025, 4, 16, 0, 0)
REFRESH_START = date(2025, 3, 1)
REFRESH_END = date(2025, 12, 31)
REFRESH_CLOCK = datetime(2025, 4, 11, 2, 30, tzinfo=UTC)
SECOND_UPLOAD = date(2025, 4, 19)
SCHEDULE_START = date(2025, 1, 1)
ROSTER_CLOCK = datetime(2024, 10, 1)
