-- The ranking beside one from a log in which no line has a client.
WITH plain AS (
    WITH manual_log AS (SELECT * REPLACE (NULL::VARCHAR AS client) FROM manual_log)
    SELECT bonus_year, bonus_month, username, total_moves AS moves FROM ${bonus_ranking}
), both_ways AS (
    SELECT bonus_year, bonus_month, username, total_moves, bonus_rank,
           coalesce(moves, 0) AS plain_moves,
           rank() OVER (PARTITION BY bonus_year, bonus_month ORDER BY plain_moves DESC)
               AS plain_rank
    FROM ${bonus_ranking} LEFT JOIN plain USING (bonus_year, bonus_month, username)
)
SELECT *, total_moves - plain_moves AS uplift, plain_rank - bonus_rank AS places_gained
FROM both_ways
