-- Where and when each non-empty login scanned.
SELECT login AS username, bool_or(kind = 'box') AS seen_in_box,
       bool_or(kind = 'dest') AS seen_in_dest,
       min(moved_at) AS first_scan_at, max(moved_at) AS last_scan_at
FROM ${complete_scans} WHERE login <> '' GROUP BY login
