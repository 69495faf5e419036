-- The export lines that are appended to the histories.
SELECT kind, lpn, from_loc, to_loc, username, moved_at, work_day, hour(moved_at) < 19 AS in_shift,
       coalesce(to_loc IS NOT NULL AND from_loc NOT IN ('0', to_loc), false) AS is_valid
FROM ${appended_lines}
