-- The inbound and outbound lines of each day.
SELECT work_day, count(*) AS log_lines FROM manual_log
WHERE work_day IS NOT NULL AND upper(flow) IN ('IN', 'OUT') GROUP BY work_day
