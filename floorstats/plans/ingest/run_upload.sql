-- The snapshot and the histories, by day, after the waiting exports were uploaded.
WITH added AS ${appended_lines},
snapshot AS ${uploaded_snapshot},
parts AS (
    SELECT 'snapshot' AS part, work_day, box_moves, dest_moves, total_moves FROM snapshot
    UNION ALL BY NAME
    SELECT 'old' AS part, work_day FROM ${stored_scans} WHERE work_day >= DATE '2024-11-16'
    UNION ALL BY NAME
    SELECT 'new' AS part, work_day FROM added WHERE work_day >= DATE '2024-11-16'
)
SELECT work_day, count(*) FILTER (part = 'snapshot') AS workers,
       coalesce(sum(COLUMNS('_moves$')), 0)::BIGINT AS "\0",
       count(*) FILTER (part <> 'snapshot') AS stored_scans,
       count(*) FILTER (part = 'new') AS added_scans
FROM parts GROUP BY work_day
