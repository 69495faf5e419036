-- The snapshot rows that are gone from the view after worker edits and a purge.
WITH edited AS ${maintain_workers},
remaining AS (
    WITH workers AS (FROM edited),
    box_moves AS (FROM box_moves WHERE moved_at >= DATE '2024-11-16'),
    dest_moves AS (FROM dest_moves WHERE moved_at >= DATE '2024-11-16')
    FROM ${daily_productivity}
)
SELECT username, work_day, total_moves,
       CASE WHEN status IS NULL THEN 'worker_deleted'
           WHEN status <> 'active' THEN 'worker_not_active'
            ELSE 'scans_purged' END AS reason,
       work_day BETWEEN DATE '2025-03-01' AND DATE '2025-04-10' AS in_range
FROM ${dated_productivity} ANTI JOIN remaining USING (username, work_day)
LEFT JOIN edited USING (username)
