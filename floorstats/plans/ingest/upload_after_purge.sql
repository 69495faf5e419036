-- The snapshot after the exports handed in before 2025-04-19, then after a purge and the others.
WITH early AS (FROM export_files WHERE loaded_at < DATE '2025-04-19'),
old AS MATERIALIZED (WITH export_files AS (FROM early) FROM ${uploaded_snapshot}),
retained AS MATERIALIZED (
    WITH export_files AS (FROM early)
    FROM (FROM ${all_scans} UNION ALL BY NAME
          SELECT kind, lpn, from_loc, to_loc, username, moved_at FROM ${appended_lines})
    WHERE moved_at >= DATE '2024-11-16'
)
FROM (
    WITH export_files AS (FROM export_files ANTI JOIN early USING (load_id)),
    box_moves AS (SELECT * EXCLUDE (kind) FROM retained WHERE kind = 'box'),
    dest_moves AS (SELECT * EXCLUDE (kind) FROM retained WHERE kind = 'dest'),
    added AS ${appended_lines},
    span AS (
        SELECT min(moved_at)::DATE AS first_day, max(moved_at) AS last FROM ${read_scan_exports}
    ),
    live AS (
        SELECT username, work_day, total_moves,
               work_day BETWEEN first_day AND last AND work_day <= DATE '2025-04-26' AS upserted
        FROM ${productivity_with_lines}, span
    ),
    counted AS (SELECT upper(username) AS username, work_day, count(*) AS n FROM added GROUP BY ALL)
    SELECT username, work_day,
           CASE WHEN live.username IS NULL THEN 'deleted' WHEN old.username IS NULL THEN 'inserted'
                WHEN upserted THEN 'updated' ELSE 'kept' END AS action,
           old.total_moves AS moves_before,
           if(action = 'kept', old.total_moves, live.total_moves) AS moves_after,
           coalesce(n, 0) AS added_scans
    FROM old FULL JOIN live USING (username, work_day) LEFT JOIN counted USING (username, work_day)
    WHERE old.username IS NOT NULL OR upserted
)
