-- Every paid person's payout for every month with a pool.
WITH terms AS (
    SELECT staff_id, bonus_year, bonus_month, full_name, cost_center,
           coalesce(pool_share, 0)::DECIMAL(7, 6) AS pool_share,
           compliance IS NOT NULL AS evaluated,
           coalesce(pool_applied, pool, 0)::DECIMAL(18, 2) AS pool,
           coalesce(compliance, 1.00) AS compliance, coalesce(deduction, 0.00) AS deduction,
           if(gift_eligible, gift_applied, 0.00) AS gift
    FROM ${maintain_staff} JOIN ${upsert_bonus_pools} ON active_flag
    LEFT JOIN ${upsert_staff_evaluations} USING (staff_id, bonus_year, bonus_month)
)
SELECT *,
       round(pool::DECIMAL(24, 2) * pool_share * compliance - deduction + gift, 2)::DECIMAL(18, 2)
           AS payout
FROM terms
