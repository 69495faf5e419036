-- The daily rows that the log credits.
SELECT username, work_day, count(*) AS credits, pallets_out, pallets_in, total_moves, moves_per_hour
FROM ${daily_productivity} JOIN ${log_credits} USING (username, work_day)
GROUP BY ALL
