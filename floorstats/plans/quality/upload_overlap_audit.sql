-- Every upload's rows by what became of them.
WITH judged AS (
    SELECT *, loaded_at::DATE - moved_at::DATE AS delay, CASE
        WHEN lpn IS NULL OR username IS NULL OR moved_at IS NULL THEN 'refused'
        WHEN from_loc IS NULL OR to_loc IS NULL
            OR scan_id = first(scan_id) OVER copies THEN 'inserted'
        WHEN load_id = first(load_id) OVER copies THEN 'repeated'
        ELSE 'stored' END AS fate
    FROM ${all_scans}
    WINDOW copies AS (
        PARTITION BY kind, lpn, from_loc, to_loc, username, moved_at ORDER BY loaded_at, scan_id)
)
SELECT kind, load_id, min(loaded_at) AS loaded_at, count(*) AS row_count,
       count(*) FILTER (fate = 'refused') AS refused,
       count(*) FILTER (fate = 'repeated') AS repeated_in_file,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'inserted' AND delay > 7) AS late,
       (max(delay) FILTER (fate = 'inserted'))::INT AS max_delay_days
FROM judged GROUP BY kind, load_id
