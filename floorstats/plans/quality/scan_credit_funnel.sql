-- Every scan row under its first outcome.
WITH judged AS (
    SELECT scan.kind, scan.moved_at::DATE AS work_day, CASE
        WHEN scan.lpn IS NULL OR scan.username IS NULL OR scan.moved_at IS NULL THEN 'refused'
        WHEN kept.scan_id IS NULL THEN 'duplicate'
        WHEN NOT in_shift THEN 'out_of_shift'
        WHEN NOT is_valid THEN 'invalid_move'
        WHEN status IS NULL THEN 'unknown_user'
        WHEN status <> 'active' THEN 'not_active'
        ELSE 'credited' END AS outcome
    FROM ${all_scans} AS scan LEFT JOIN ${stored_scans} AS kept USING (kind, scan_id)
    LEFT JOIN workers ON upper(workers.username) = login
)
SELECT kind, work_day, outcome, count(*) AS scans FROM judged GROUP BY ALL
