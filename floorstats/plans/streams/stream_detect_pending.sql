-- Where and when the unknown logins scanned.
FROM ${scanner_logins} ANTI JOIN ${workers_by_login} USING (username)
