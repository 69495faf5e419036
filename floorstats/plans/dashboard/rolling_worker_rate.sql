-- Each daily row's last 28 days, for the worker and for the whole role.
WITH daily AS ${dated_productivity},
own AS (
    SELECT username, work_day, job_role, count(*) OVER recent AS days_28,
           (sum(total_moves) OVER recent)::BIGINT AS total_moves,
           coalesce(sum(effective_hours) OVER recent, 0)::DECIMAL(18, 2) AS effective_hours
    FROM daily
    WINDOW recent AS (PARTITION BY username ORDER BY work_day RANGE INTERVAL 27 DAYS PRECEDING)
), shared AS (
    SELECT username, work_day, sum(total_moves) OVER recent AS total_moves,
           sum(effective_hours) OVER recent AS effective_hours
    FROM daily
    WINDOW recent AS (PARTITION BY job_role ORDER BY work_day RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT username, work_day, job_role, days_28, total_moves AS moves_28, effective_hours AS hours_28,
       ${moves_per_hour} AS rate_28, role_rate_28
FROM own JOIN (SELECT username, work_day, ${moves_per_hour} AS role_rate_28 FROM shared)
USING (username, work_day)
