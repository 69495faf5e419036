-- The credits that reach no active worker.
SELECT username, coalesce(status, 'unknown') AS reason, count(*) AS credits,
       sum(credit)::BIGINT AS pallets_lost, count(DISTINCT typed_name) AS spellings,
       min(work_day) AS first_day, max(work_day) AS last_day
FROM ${log_credits} LEFT JOIN ${workers_by_login} USING (username)
WHERE status IS DISTINCT FROM 'active' GROUP BY ALL
