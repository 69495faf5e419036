-- What the upload service leaves for each day when lines before 2024-11-16 expire.
WITH added AS (FROM ${appended_lines} WHERE work_day >= DATE '2024-11-16'),
scans AS (
    SELECT login, work_day FROM ${stored_scans}
    UNION ALL
    SELECT upper(username), work_day FROM added
), parts AS (
    SELECT 'snapshot' AS part, work_day, total_moves FROM ${productivity_with_lines}
    WHERE work_day <= DATE '2025-04-26'
    UNION ALL
    SELECT 'scan', work_day, 0 FROM scans WHERE work_day >= DATE '2024-11-16'
    UNION ALL
    SELECT 'expired', moved_at::DATE, 0 FROM ${read_scan_exports} WHERE moved_at < DATE '2024-11-16'
    UNION ALL
    SELECT 'login', min(work_day), 0 FROM scans
    WHERE login <> '' AND login NOT IN (SELECT upper(username) FROM workers) GROUP BY login
    UNION ALL
    SELECT 'file', loaded_at::DATE, 0 FROM export_files
)
SELECT work_day, count(*) FILTER (part = 'snapshot') AS workers,
       sum(total_moves)::BIGINT AS total_moves, count(*) FILTER (part = 'scan') AS stored_scans,
       count(*) FILTER (part = 'expired') AS expired_lines,
       count(*) FILTER (part = 'login') AS new_logins,
       count(*) FILTER (part = 'file') AS files_logged
FROM parts GROUP BY work_day
