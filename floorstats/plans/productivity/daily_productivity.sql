-- Measures, hours and rate of each active worker and day.
SELECT day.username, work_day, full_name, job_role, equipment, factor,
       isodow(work_day)::INT AS iso_weekday, week(work_day)::INT AS iso_week,
       month(work_day)::INT AS cal_month, year(work_day)::INT AS cal_year,
       box_moves, dest_moves, pallets_out, pallets_in, total_moves, effective_hours,
       ${moves_per_hour} AS moves_per_hour
FROM (SELECT *, box_moves + dest_moves + pallets_out + pallets_in AS total_moves
      FROM ${login_activity}) AS day
JOIN workers ON upper(workers.username) = day.username AND status = 'active'
LEFT JOIN ${weekday_hours} AS hours ON hours.iso_weekday = isodow(work_day)
