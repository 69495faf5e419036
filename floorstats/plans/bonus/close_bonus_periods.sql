-- Pool, ranking and staff sheet of every period, summed up.
WITH ranked AS (
    SELECT bonus_year, bonus_month, count(*) AS people, sum(total_moves) AS moves,
           first(username ORDER BY total_moves DESC, username) AS top_worker
    FROM ${bonus_ranking} GROUP BY ALL
), sheets AS (
    SELECT bonus_year, bonus_month, count(*) AS paid, count(*) FILTER (evaluated) AS judged,
           sum(payout) AS money
    FROM ${staff_bonus_sheet} GROUP BY ALL
)
SELECT bonus_year, bonus_month, billed_pallets, pool, coalesce(people, 0) AS workers,
       coalesce(moves, 0)::BIGINT AS total_moves, top_worker, coalesce(paid, 0) AS staff_paid,
       coalesce(judged, 0) AS staff_evaluated, coalesce(money, 0)::DECIMAL(28, 2) AS staff_payout
FROM ${upsert_bonus_pools} FULL JOIN ranked USING (bonus_year, bonus_month)
LEFT JOIN sheets USING (bonus_year, bonus_month)
