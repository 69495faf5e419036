-- The counted scans that undo the same login's scan of at most ten minutes before.
WITH judged AS (
    SELECT *, lag(login) OVER trail = login AND lag(from_loc) OVER trail = to_loc
              AND lag(to_loc) OVER trail = from_loc
              AND lag(moved_at) OVER trail >= moved_at - INTERVAL 10 MINUTES AS undoes
    FROM ${stored_scans} WHERE in_shift AND is_valid
    WINDOW trail AS (PARTITION BY lpn ORDER BY moved_at, kind, scan_id)
)
SELECT year(work_day - 15)::INT AS bonus_year, month(work_day - 15)::INT AS bonus_month,
       login AS username, count(*) AS moves, count(*) FILTER (undoes) AS reversals,
       count(*) FILTER (undoes) / count(*) AS reversal_share
FROM judged GROUP BY ALL
