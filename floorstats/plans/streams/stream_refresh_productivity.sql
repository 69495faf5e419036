-- The daily rows through 2025-04-16.
SELECT username, work_day, box_moves, dest_moves, pallets_out, pallets_in, total_moves,
       effective_hours, moves_per_hour
FROM ${daily_productivity} WHERE work_day <= DATE '2025-04-16'
