-- Each login's distinct successive states with their validity.
WITH states AS (
    SELECT username, NULL::TIMESTAMP AS valid_from, (status, job_role, equipment, factor) AS state
    FROM ${workers_by_login}
    UNION ALL
    SELECT username, edited_at,
           if(edit_kind = 'save', (status, job_role, equipment, factor),
               ('deleted', NULL, NULL, NULL))
    FROM ${sound_worker_edits}
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY username, edited_at)
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY username ORDER BY valid_from NULLS FIRST)
)
SELECT username, (row_number() OVER life)::INT AS version, state[1] AS status, state[2] AS job_role,
       state[3] AS equipment, state[4] AS factor, valid_from, lead(valid_from) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY username ORDER BY valid_from NULLS FIRST)
