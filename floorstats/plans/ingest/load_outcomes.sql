-- What became of each upload's lines. The measured duration is left out.
WITH parsed AS (
    SELECT load_id, count(*) AS lines, count(reject_reason) AS bad,
           min(moved_at)::DATE AS first_day, max(moved_at)::DATE AS last_day
    FROM ${read_scan_exports} GROUP BY ALL
), added AS (SELECT load_id, count(*) AS new FROM ${appended_lines} GROUP BY ALL)
SELECT load_id, kind, file_name, loaded_by, loaded_at, coalesce(lines, 0) AS row_count,
       coalesce(bad, 0) AS refused, coalesce(lines - bad - coalesce(new, 0), 0) AS duplicates,
       coalesce(new, 0) AS inserted, first_day, last_day
FROM export_files LEFT JOIN parsed USING (load_id) LEFT JOIN added USING (load_id)
