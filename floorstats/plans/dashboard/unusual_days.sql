-- The days more than a fifth off their weekday's median rate.
WITH compared AS (
    SELECT *, median(moves_per_hour::DECIMAL(19, 3))
        OVER (PARTITION BY isodow(work_day)) AS usual_rate
    FROM ${daily_trend} WHERE effective_hours > 0
)
SELECT work_day, if(moves_per_hour < usual_rate, 'low', 'high') AS direction, moves_per_hour,
       usual_rate, workers, log_lines, note, coalesce(note, '') <> '' AS explained
FROM compared WHERE usual_rate > 0 AND 5 * abs(moves_per_hour - usual_rate) > usual_rate
