-- Each month's last pool edit.
SELECT bonus_year, bonus_month, billed_pallets, pallet_rate, pool,
       min(edited_at) OVER (PARTITION BY bonus_year, bonus_month) AS created_at,
       edited_at AS updated_at
FROM ${priced_pool_edits}
QUALIFY 1 = row_number() OVER (
    PARTITION BY bonus_year, bonus_month ORDER BY edited_at DESC, edit_id DESC)
