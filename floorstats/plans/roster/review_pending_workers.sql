-- Each pending worker's scans of the 30 days through 2025-04-15.
SELECT worker.username, count(*) FILTER (kind = 'box') AS box_scans,
       count(*) FILTER (kind = 'dest') AS dest_scans, count(DISTINCT work_day) AS active_days,
       max(moved_at) AS last_scan_at, count(*) OVER () AS pending_total
FROM ${workers_by_login} AS worker
LEFT JOIN ${stored_scans}
    ON login = worker.username AND DATE '2025-04-15' - work_day BETWEEN 0 AND 29
WHERE status = 'pending' GROUP BY worker.username
