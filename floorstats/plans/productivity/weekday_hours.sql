-- The effective hours of each weekday's newest schedule row.
SELECT DISTINCT ON (iso_weekday) iso_weekday,
       round(shift_hours::DECIMAL(9, 2) * effectiveness, 2)::DECIMAL(5, 2) AS effective_hours
FROM shift_schedule ORDER BY iso_weekday, schedule_id DESC
