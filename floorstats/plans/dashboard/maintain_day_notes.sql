-- Each day's last save that no delete follows.
SELECT work_day, note, author, min(edited_at) OVER (PARTITION BY work_day) AS created_at,
       edited_at AS updated_at
FROM note_edits AS save
WHERE edit_kind = 'save' AND work_day IS NOT NULL AND note IS NOT NULL AND NOT EXISTS (
    FROM note_edits AS later WHERE later.edit_kind = 'delete' AND later.work_day = save.work_day
     AND (later.edited_at, later.edit_id) > (save.edited_at, save.edit_id))
QUALIFY row_number() OVER (PARTITION BY work_day ORDER BY edited_at DESC, edit_id DESC) = 1
