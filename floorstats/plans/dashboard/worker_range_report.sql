-- Each worker's totals and best day from December through February.
WITH totals AS (
    SELECT username, full_name, job_role, count(*) AS days,
           sum(COLUMNS('_moves$|^pallets_'))::BIGINT AS "\0",
           coalesce(sum(effective_hours), 0)::DECIMAL(18, 2) AS effective_hours,
           first(work_day ORDER BY moves_per_hour DESC, work_day) AS best_day,
           max(moves_per_hour) AS best_rate
    FROM ${daily_productivity} WHERE work_day BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'
    GROUP BY ALL
)
SELECT * EXCLUDE (best_day, best_rate), ${moves_per_hour} AS moves_per_hour, best_day, best_rate
FROM totals
