-- The scan rows that have a label, a login and a time.
SELECT *, moved_at::DATE AS work_day, upper(username) AS login,
       hour(moved_at) < 19 AS in_shift,
       coalesce(to_loc IS NOT NULL AND from_loc NOT IN ('0', to_loc), false) AS is_valid
FROM ${all_scans}
WHERE lpn IS NOT NULL AND username IS NOT NULL AND moved_at IS NOT NULL
