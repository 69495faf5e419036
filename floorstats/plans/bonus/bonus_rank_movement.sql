-- Each ranking row beside the worker's earlier ones.
WITH ranks AS (
    SELECT *, 12 * bonus_year + bonus_month AS n,
           n - row_number() OVER (PARTITION BY username ORDER BY bonus_year, bonus_month) AS streak
    FROM ${bonus_ranking}
)
SELECT now.bonus_year, now.bonus_month, now.username, now.total_moves, now.bonus_rank,
       before.bonus_rank AS previous_rank, before.bonus_rank - now.bonus_rank AS places_gained,
       now.total_moves - before.total_moves AS moves_change,
       min(now.bonus_rank) OVER (PARTITION BY now.username ORDER BY now.n) AS best_rank_so_far,
       count(*) OVER (PARTITION BY now.username, now.streak ORDER BY now.n) AS periods_in_a_row
FROM ranks AS now LEFT JOIN ranks AS before
    ON before.username = now.username AND before.n = now.n - 1
