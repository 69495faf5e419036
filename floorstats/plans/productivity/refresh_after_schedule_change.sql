-- The days whose hours the schedule edits change, if 2025-01-01 through 2025-04-15 is refreshed.
WITH deciding AS (
    SELECT DISTINCT ON (iso_weekday) iso_weekday, edit_kind,
           round(shift_hours::DECIMAL(9, 2) * coalesce(effectiveness, 0.85), 2) AS hours
    FROM schedule_edits
    WHERE iso_weekday BETWEEN 1 AND 7
      AND (edit_kind = 'delete' OR edit_kind = 'save' AND abs(hours) < 1000)
    ORDER BY iso_weekday, edited_at DESC, edit_id DESC
), rated AS (
    SELECT *, ${moves_per_hour} AS new_rate,
           work_day BETWEEN DATE '2025-01-01' AND DATE '2025-04-15' AS refreshed
    FROM (
        SELECT old.* RENAME (effective_hours AS old_hours, moves_per_hour AS old_rate),
               CASE edit_kind WHEN 'save' THEN hours WHEN 'delete' THEN NULL
                    ELSE old.effective_hours END::DECIMAL(5, 2) AS effective_hours
        FROM ${dated_productivity} AS old LEFT JOIN deciding USING (iso_weekday)
    )
), daily AS (
    SELECT * REPLACE (if(refreshed, effective_hours, old_hours) AS effective_hours) FROM rated
)
SELECT rated.username, work_day, rated.total_moves, old_hours, old_rate,
       rated.effective_hours AS new_hours, new_rate, refreshed,
       if(refreshed, new_rate, old_rate) AS stored_rate, week.moves_per_hour AS week_rate
FROM rated JOIN ${weeks_of_daily} AS week
    ON week.username = rated.username AND week_start = date_trunc('week', work_day)
WHERE old_hours IS DISTINCT FROM rated.effective_hours
