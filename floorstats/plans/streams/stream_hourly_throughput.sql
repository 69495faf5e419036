-- Valid scans and their logins per clock hour.
SELECT date_trunc('hour', moved_at) AS hour_start, count(*) FILTER (kind = 'box') AS box_moves,
       count(*) FILTER (kind = 'dest') AS dest_moves, count(DISTINCT login) AS logins
FROM ${stored_scans} WHERE is_valid GROUP BY ALL
