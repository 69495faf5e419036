-- Valid scans by kind, weekday and hour.
WITH valid AS (
    SELECT *, count(*) OVER (PARTITION BY kind, date_trunc('hour', moved_at)) AS that_hour,
           count(*) OVER (PARTITION BY kind) AS that_kind
    FROM ${stored_scans} WHERE is_valid
)
SELECT kind, isodow(work_day)::INT AS iso_weekday, hour(moved_at)::INT AS hour_of_day, in_shift,
       count(*) AS moves, count(DISTINCT work_day) AS days, count(DISTINCT login) AS logins,
       max(that_hour) AS peak_moves, first(work_day ORDER BY that_hour DESC, work_day) AS peak_day,
       count(*) / max(that_kind) AS share
FROM valid GROUP BY ALL
