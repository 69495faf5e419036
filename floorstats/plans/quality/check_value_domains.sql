-- Every value outside its allowed set or documented range.
WITH people AS (
    SELECT 'workers' AS table_name, username AS row_key, status, factor FROM workers
    UNION ALL
    SELECT 'worker_edits', edit_id::VARCHAR, status, factor FROM worker_edits
)
SELECT table_name, row_key, 'status' AS column_name, 'error' AS severity FROM people
WHERE status NOT IN ('pending', 'active', 'inactive')
UNION SELECT table_name, row_key, 'factor', 'warning' FROM people
WHERE factor NOT BETWEEN 0.70 AND 1.00
UNION SELECT 'shift_schedule', schedule_id::VARCHAR, 'iso_weekday', 'error' FROM shift_schedule
WHERE iso_weekday NOT BETWEEN 1 AND 7
UNION SELECT 'staff_edits', edit_id::VARCHAR, 'pool_share', 'warning' FROM staff_edits
WHERE pool_share NOT BETWEEN 0 AND 1
UNION SELECT 'evaluation_edits', edit_id::VARCHAR, 'compliance', 'warning' FROM evaluation_edits
WHERE compliance NOT BETWEEN 0 AND 1
UNION SELECT 'evaluation_edits', edit_id::VARCHAR, 'bonus_month', 'error' FROM evaluation_edits
WHERE bonus_month NOT BETWEEN 1 AND 12
UNION SELECT 'pool_edits', edit_id::VARCHAR, 'bonus_month', 'error' FROM pool_edits
WHERE bonus_month NOT BETWEEN 1 AND 12
