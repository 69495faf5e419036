-- The aliases, plus the full names of active workers that were still free.
SELECT alias_name, username, false AS inserted FROM worker_aliases
UNION ALL
SELECT upper(full_name), min(username), true FROM workers
WHERE status = 'active' AND full_name <> ''
  AND upper(full_name) NOT IN (SELECT alias_name FROM worker_aliases)
GROUP BY upper(full_name)
