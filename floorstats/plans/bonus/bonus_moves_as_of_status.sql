-- Period totals under the version in force each midnight and under the last version.
WITH versions AS ${worker_status_history},
workers AS (
    SELECT * REPLACE ('active' AS status), NULL AS full_name FROM versions WHERE valid_to IS NULL
),
days AS (
    SELECT day.*, EXISTS (
        FROM versions AS v WHERE v.username = day.username AND v.status = 'active'
         AND coalesce(valid_from <= work_day, true) AND coalesce(work_day < valid_to, true))
             AS was_active
    FROM ${dated_productivity} AS day
)
SELECT bonus_year, bonus_month, username, status AS current_status,
       sum(total_moves)::BIGINT AS all_moves,
       sum(if(was_active, total_moves, 0))::BIGINT AS moves_then,
       if(status = 'active', all_moves, 0) AS moves_now, moves_now - moves_then AS difference
FROM days JOIN versions USING (username) WHERE valid_to IS NULL
GROUP BY bonus_year, bonus_month, username, status
