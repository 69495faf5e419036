-- The accepted export lines that neither a stored scan nor an earlier line anticipates.
SELECT line.*, line.moved_at::DATE AS work_day, file.loaded_at
FROM ${read_scan_exports} AS line JOIN export_files AS file USING (load_id)
WHERE reject_reason IS NULL AND NOT EXISTS (
    FROM ${all_scans} AS old
    WHERE old.kind = line.kind AND old.lpn = line.lpn AND old.from_loc = line.from_loc
      AND old.to_loc = line.to_loc AND old.username = line.username
      AND old.moved_at = line.moved_at)
QUALIFY from_loc IS NULL OR to_loc IS NULL OR 1 = row_number() OVER (
    PARTITION BY line.kind, lpn, from_loc, to_loc, username, moved_at
    ORDER BY file.loaded_at, load_id, line_no)
