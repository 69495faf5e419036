-- Every null in a required column.
WITH tested AS (
    SELECT kind || '_moves' AS table_name, scan_id AS row_id,
           [if(lpn IS NULL, 'lpn', NULL), if(moved_at IS NULL, 'moved_at', NULL),
            if(username IS NULL, 'username', NULL)] AS missing
    FROM ${all_scans}
    UNION ALL
    SELECT 'worker_edits', edit_id,
           [if(username IS NULL, 'username', NULL),
            if(edit_kind = 'save' AND status IS NULL, 'status', NULL)]
    FROM worker_edits
    UNION ALL
    SELECT 'staff_edits', edit_id, [if(edit_kind = 'save' AND full_name IS NULL, 'full_name', NULL)]
    FROM staff_edits
    UNION ALL
    SELECT 'evaluation_edits', edit_id,
           [if(staff_id IS NULL, 'staff_id', NULL), if(bonus_year IS NULL, 'bonus_year', NULL),
            if(bonus_month IS NULL, 'bonus_month', NULL)]
    FROM evaluation_edits
    UNION ALL
    SELECT 'pool_edits', edit_id,
           [if(bonus_year IS NULL, 'bonus_year', NULL),
               if(bonus_month IS NULL, 'bonus_month', NULL)]
    FROM pool_edits
    UNION ALL
    SELECT 'note_edits', edit_id,
           [if(work_day IS NULL, 'work_day', NULL),
            if(edit_kind = 'save' AND note IS NULL, 'note', NULL)]
    FROM note_edits
)
SELECT DISTINCT * FROM (SELECT table_name, row_id, unnest(missing) AS column_name FROM tested)
WHERE column_name IS NOT NULL
