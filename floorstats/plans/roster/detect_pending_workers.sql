-- The logins that the master lacks, as they are registered.
SELECT username, if(seen_in_box, 'box_moves', 'dest_moves') AS origin, username AS full_name,
       'pending' AS status, 1.00 AS factor, true AS active_flag
FROM ${scanner_logins} ANTI JOIN ${workers_by_login} USING (username)
