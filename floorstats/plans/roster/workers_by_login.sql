-- The master with upper-cased usernames.
SELECT upper(username) AS username, national_id, full_name, job_role, equipment, factor, status
FROM workers
