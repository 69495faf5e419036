-- Each known worker's last absence edit of a real month.
SELECT upper(username) AS username, bonus_year, bonus_month, coalesce(absent, false) AS absent,
       edited_at AS updated_at
FROM absence_edits
WHERE bonus_year IS NOT NULL AND bonus_month BETWEEN 1 AND 12
  AND upper(username) IN (SELECT username FROM ${workers_by_login})
QUALIFY 1 = row_number() OVER (
    PARTITION BY upper(username), bonus_year, bonus_month ORDER BY edited_at DESC, edit_id DESC)
