-- Each listed person's last evaluation of a month since their last delete.
WITH latest AS (
    FROM evaluation_edits AS e
    WHERE bonus_year IS NOT NULL AND bonus_month BETWEEN 1 AND 12
      AND staff_id IN (SELECT staff_id FROM ${maintain_staff})
      AND NOT EXISTS (FROM staff_edits AS s WHERE s.staff_id = e.staff_id AND s.edit_kind = 'delete'
                                              AND e.edited_at <= s.edited_at)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY staff_id, bonus_year, bonus_month ORDER BY edited_at DESC, edit_id DESC)
)
SELECT staff_id, bonus_year, bonus_month, coalesce(compliance, 1.00) AS compliance,
       coalesce(deduction, 0.00) AS deduction, coalesce(gift_eligible, true) AS gift_eligible,
       coalesce(gift, 0.00) AS gift_applied,
       coalesce((SELECT pool FROM ${priced_pool_edits} AS p
                 WHERE p.bonus_year = latest.bonus_year AND p.bonus_month = latest.bonus_month
                   AND p.edited_at <= latest.edited_at
                 ORDER BY p.edited_at DESC, p.edit_id DESC LIMIT 1), 0)::DECIMAL(18, 2)
                     AS pool_applied,
       edited_at AS updated_at
FROM latest
