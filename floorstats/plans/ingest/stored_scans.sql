-- The first copy of every scan; a row without both locations is never a copy.
SELECT * FROM ${complete_scans}
QUALIFY from_loc IS NULL OR to_loc IS NULL OR 1 = row_number() OVER (
    PARTITION BY kind, lpn, from_loc, to_loc, username, moved_at ORDER BY loaded_at, scan_id)
