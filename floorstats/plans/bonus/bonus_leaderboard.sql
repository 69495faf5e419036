-- The first ten of every period's ranking.
SELECT bonus_year, bonus_month, (row_number() OVER period)::INT AS place, username, full_name,
       total_moves, bonus_rank, first(total_moves) OVER period - total_moves AS behind_leader
FROM ${bonus_ranking}
WINDOW period AS (PARTITION BY bonus_year, bonus_month ORDER BY total_moves DESC, username)
QUALIFY place <= 10
