-- The master after each login's last sound save or delete.
WITH deciding AS (
    FROM ${sound_worker_edits}
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_edit_id FROM ${workers_by_login} ANTI JOIN deciding USING (username)
UNION ALL
SELECT username, national_id, full_name, job_role, equipment, factor, status, edit_id
FROM deciding WHERE edit_kind = 'save'
