-- The evaluation edits made up to their person's last delete.
WITH deletes AS (
    SELECT staff_id, max(edited_at) AS deleted_at FROM staff_edits
    WHERE edit_kind = 'delete' GROUP BY ALL
)
SELECT staff_id, bonus_year, bonus_month, deleted_at, count(DISTINCT edit_id) AS edits_lost,
       last(edit_id ORDER BY edited_at, edit_id) AS last_edit_id,
       staff_id IN (SELECT staff_id FROM ${maintain_staff}) AS person_restored
FROM evaluation_edits JOIN deletes USING (staff_id)
WHERE edited_at <= deleted_at AND bonus_year IS NOT NULL AND bonus_month BETWEEN 1 AND 12
GROUP BY staff_id, bonus_year, bonus_month, deleted_at
