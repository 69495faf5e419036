-- The enlarged master after each pending worker's first sound decision.
WITH master AS (
    FROM ${workers_by_login}
    UNION ALL BY NAME
    SELECT username, full_name, status, factor FROM ${detect_pending_workers}
), decisions AS (
    SELECT * REPLACE (upper(username) AS username) FROM worker_edits
    WHERE (edit_kind = 'reject' OR edit_kind = 'accept' AND full_name <> '' AND job_role <> '')
      AND upper(username) IN (SELECT username FROM master WHERE status = 'pending')
    QUALIFY row_number() OVER (PARTITION BY upper(username) ORDER BY edited_at, edit_id) = 1
)
SELECT *, NULL::BIGINT AS decision_id FROM master ANTI JOIN decisions USING (username)
UNION ALL
SELECT master.* REPLACE ('inactive' AS status), edit_id
FROM master JOIN decisions USING (username) WHERE edit_kind = 'reject'
UNION ALL
SELECT username, national_id, full_name, job_role, equipment, factor, 'active', edit_id
FROM decisions WHERE edit_kind = 'accept'
