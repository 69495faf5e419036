-- The sound staff edits with their person's id, the unnumbered ones numbered in edit order.
WITH sound AS (
    SELECT DISTINCT * FROM staff_edits
    WHERE edit_kind = 'save' AND full_name IS NOT NULL
        OR edit_kind = 'delete' AND staff_id IS NOT NULL
)
SELECT *, staff_id IS NULL AS is_new, coalesce(staff_id,
    (SELECT coalesce(max(staff_id), 0) FROM staff_edits)
    + row_number() OVER (PARTITION BY staff_id ORDER BY edited_at, edit_id)) AS id
FROM sound
