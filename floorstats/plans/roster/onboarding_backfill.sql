-- The daily rows that the decisions add.
WITH before AS ${dated_productivity}, decided AS ${apply_worker_decisions},
after AS (WITH workers AS (FROM decided) FROM ${dated_productivity})
SELECT username, work_day, after.full_name, after.job_role, box_moves, dest_moves, pallets_out,
       pallets_in, total_moves, moves_per_hour, decision_id
FROM after ANTI JOIN before USING (username, work_day) JOIN decided USING (username)
