-- The daily snapshot after the waiting exports were uploaded.
WITH added AS ${appended_lines},
recomputed AS (
    FROM ${productivity_with_lines}
    WHERE work_day <= DATE '2025-04-26'
      AND (SELECT work_day BETWEEN min(moved_at)::DATE AND max(moved_at) FROM ${read_scan_exports})
)
FROM recomputed
UNION ALL
FROM ${dated_productivity} ANTI JOIN recomputed USING (username, work_day)
WHERE work_day <= DATE '2025-04-15'
