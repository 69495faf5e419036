-- The daily breakdown as it comes back from CSV, where empty text is null.
SELECT nullif(username, '') AS username, work_day, nullif(full_name, '') AS full_name,
       nullif(job_role, '') AS job_role, box_moves, dest_moves,
       COLUMNS('^pallets_|total_moves')::DECIMAL(18, 2) AS "\0", effective_hours, moves_per_hour
FROM ${dated_productivity}
