-- Totals by month, role and equipment with their subtotals.
SELECT *, ${moves_per_hour} AS moves_per_hour
FROM (
    SELECT CASE grouping(month_start, job_role, equipment)
               WHEN 0 THEN 'equipment' WHEN 1 THEN 'role' WHEN 3 THEN 'month'
                   ELSE 'all' END AS grain,
           month_start, job_role, equipment, count(DISTINCT username) AS workers,
           count(*) AS worker_days, sum(total_moves)::BIGINT AS total_moves,
           coalesce(sum(effective_hours), 0)::DECIMAL(18, 2) AS effective_hours
    FROM (SELECT *, date_trunc('month', work_day)::DATE AS month_start FROM ${dated_productivity})
    GROUP BY ROLLUP (month_start, job_role, equipment) HAVING count(*) > 0
)
