-- The sound pool edits with the rate and pool that each sets.
SELECT *, ${pallet_rate} AS pallet_rate, (pallets::BIGINT * pallet_rate)::DECIMAL(12, 0) AS pool
FROM (SELECT *, billed_pallets AS pallets FROM pool_edits)
WHERE bonus_year IS NOT NULL AND bonus_month BETWEEN 1 AND 12
