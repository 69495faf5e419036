-- Every null-free key held by several rows.
WITH counted AS (
    SELECT kind || '_scan' AS rule, min(scan_id)::VARCHAR AS row_key, count(*) AS copies
    FROM ${complete_scans} WHERE from_loc IS NOT NULL AND to_loc IS NOT NULL
    GROUP BY kind, lpn, from_loc, to_loc, username, moved_at
    UNION ALL SELECT 'alias_any_case', upper(alias_name), count(*) FROM worker_aliases GROUP BY 2
    UNION ALL SELECT 'schedule_weekday', iso_weekday::VARCHAR, count(*)
    FROM shift_schedule GROUP BY 2
    UNION ALL SELECT 'worker_national_id', national_id, count(*) FROM ${maintain_workers} GROUP BY 2
    UNION ALL SELECT 'staff_national_id', national_id, count(*) FROM ${maintain_staff} GROUP BY 2
)
FROM counted WHERE copies > 1 AND row_key IS NOT NULL
