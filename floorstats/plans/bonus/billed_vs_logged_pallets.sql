-- Billed and logged pallets of every period that has either.
WITH logged AS (
    SELECT year(work_day - 15)::INT AS bonus_year, month(work_day - 15)::INT AS bonus_month,
           sum(pallets) FILTER (upper(flow) = 'IN') AS inbound,
           sum(pallets) FILTER (upper(flow) = 'OUT') AS outbound
    FROM manual_log WHERE work_day IS NOT NULL AND upper(flow) IN ('IN', 'OUT') GROUP BY ALL
), periods AS (
    SELECT *, coalesce(inbound, 0)::BIGINT AS logged_in,
           coalesce(outbound, 0)::BIGINT AS logged_out,
           logged_in + logged_out AS pallets
    FROM ${upsert_bonus_pools} FULL JOIN logged USING (bonus_year, bonus_month)
)
SELECT bonus_year, bonus_month, billed_pallets, logged_in, logged_out,
       billed_pallets - pallets AS difference, pallet_rate AS billed_rate,
       ${pallet_rate} AS logged_rate
FROM periods
