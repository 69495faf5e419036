-- Each label's latest scan with a location.
SELECT lpn, to_loc AS loc, moved_at, kind, login AS username,
       min(moved_at) OVER (PARTITION BY lpn) AS first_seen_at
FROM ${complete_scans} WHERE to_loc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lpn ORDER BY moved_at DESC, kind DESC, scan_id DESC) = 1
