-- When each row was created: at the load, or by its first save that no delete follows.
WITH edits AS (
    SELECT 'workers' AS table_name, username AS row_key, edit_kind, edited_at, edit_id
    FROM ${sound_worker_edits}
    UNION ALL
    SELECT 'staff', id::VARCHAR, edit_kind, edited_at, edit_id FROM ${numbered_staff_edits}
), deletes AS (FROM edits WHERE edit_kind = 'delete'),
loaded AS (
    FROM (SELECT 'workers' AS table_name, upper(username) AS row_key FROM workers
          UNION ALL SELECT 'aliases', alias_name FROM worker_aliases)
    ANTI JOIN deletes USING (table_name, row_key)
)
SELECT *, TIMESTAMP '2024-10-01' AS created_at, NULL::TIMESTAMP AS updated_at FROM loaded
UNION ALL
SELECT table_name, row_key, min(edited_at), NULL
FROM edits AS e ANTI JOIN loaded USING (table_name, row_key)
WHERE NOT EXISTS (FROM deletes AS d WHERE d.table_name = e.table_name AND d.row_key = e.row_key
                                      AND (d.edited_at, d.edit_id) >= (e.edited_at, e.edit_id))
GROUP BY table_name, row_key
UNION ALL
SELECT 'evaluations', concat_ws('/', staff_id, bonus_year, bonus_month), min(edited_at), updated_at
FROM ${upsert_staff_evaluations}
JOIN evaluation_edits AS e USING (staff_id, bonus_year, bonus_month)
WHERE NOT EXISTS (FROM deletes AS d WHERE d.table_name = 'staff' AND d.row_key = staff_id::VARCHAR
                                      AND d.edited_at >= e.edited_at)
GROUP BY staff_id, bonus_year, bonus_month, updated_at
