-- The lengths of all stays at each location.
WITH arrivals AS (
    FROM ${stored_scans} WHERE to_loc IS NOT NULL
    QUALIFY to_loc IS DISTINCT FROM lag(to_loc)
        OVER (PARTITION BY lpn ORDER BY moved_at, kind, scan_id)
), stays AS (
    SELECT to_loc AS loc,
           (epoch_us(lead(moved_at) OVER trail) - epoch_us(moved_at)) / 1e6 AS seconds
    FROM arrivals WINDOW trail AS (PARTITION BY lpn ORDER BY moved_at, kind, scan_id)
)
SELECT loc, count(seconds) AS ended_stays, count(*) - count(seconds) AS open_stays,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM stays GROUP BY loc
