-- The labels without a valid destination scan within a day of their first box scan.
WITH scans AS ${complete_scans},
received AS (
    SELECT lpn, moved_at AS received_at, moved_at + INTERVAL 24 HOURS AS due_at, login AS receiver
    FROM scans WHERE kind = 'box'
    QUALIFY row_number() OVER (PARTITION BY lpn ORDER BY moved_at, scan_id) = 1
)
FROM received
WHERE due_at < TIMESTAMP '2025-04-16' AND NOT EXISTS (
    FROM scans WHERE scans.lpn = received.lpn AND kind = 'dest' AND is_valid
                 AND moved_at BETWEEN received_at AND due_at)
