-- The scans that do not start where the label's scan before ended.
SELECT kind, scan_id, lpn, moved_at, login AS username, from_loc,
       lag(to_loc) OVER trail AS expected_loc, lag(moved_at) OVER trail AS previous_at
FROM ${stored_scans}
WINDOW trail AS (PARTITION BY lpn ORDER BY moved_at, kind, scan_id)
QUALIFY from_loc <> expected_loc
