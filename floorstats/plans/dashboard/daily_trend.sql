-- Everyone's rate per day with the log volume and the note.
WITH days AS (
    SELECT work_day, count(*) AS workers, sum(total_moves)::BIGINT AS total_moves,
           coalesce(sum(effective_hours), 0)::DECIMAL(18, 2) AS effective_hours
    FROM ${dated_productivity} GROUP BY work_day
)
SELECT days.*, ${moves_per_hour} AS moves_per_hour, coalesce(log_lines, 0) AS log_lines, note,
       author
FROM days LEFT JOIN ${daily_log_lines} USING (work_day)
LEFT JOIN ${maintain_day_notes} USING (work_day)
