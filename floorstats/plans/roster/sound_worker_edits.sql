-- The saves and deletes that are not refused.
SELECT DISTINCT * REPLACE (upper(username) AS username) FROM worker_edits
WHERE username IS NOT NULL AND CASE edit_kind
    WHEN 'save' THEN status IN ('pending', 'active', 'inactive')
    WHEN 'delete' THEN upper(username) NOT IN (SELECT upper(username) FROM worker_aliases) END
