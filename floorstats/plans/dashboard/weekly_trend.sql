-- Everyone's rate per week and its change.
WITH totals AS (
    SELECT week_start, count(*) AS workers, sum(days)::BIGINT AS worker_days,
           sum(COLUMNS('_moves$|^pallets_'))::BIGINT AS "\0",
           sum(effective_hours)::DECIMAL(18, 2) AS effective_hours
    FROM ${weekly_productivity} GROUP BY week_start
), weeks AS (SELECT *, ${moves_per_hour} AS moves_per_hour FROM totals)
SELECT now.*, (now.moves_per_hour - before.moves_per_hour)::DECIMAL(18, 2) AS rate_change
FROM weeks AS now LEFT JOIN weeks AS before ON before.week_start = now.week_start - 7
