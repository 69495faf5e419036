-- The relation named daily, rolled up by worker and week.
SELECT *, ${moves_per_hour} AS moves_per_hour
FROM (
    SELECT username, date_trunc('week', work_day)::DATE AS week_start,
           isoyear(work_day)::INT AS iso_year, week(work_day)::INT AS iso_week, count(*) AS days,
           sum(COLUMNS('_moves$|^pallets_'))::BIGINT AS "\0",
           coalesce(sum(effective_hours), 0)::DECIMAL(18, 2) AS effective_hours
    FROM daily GROUP BY ALL
)
