-- Every line of the exports as a typed scan or with the reason for refusing it.
WITH lines AS (
    SELECT load_id, kind, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM export_files)
), cut AS (
    SELECT load_id, line_no, kind,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM lines WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT *, CASE
        WHEN kind NOT IN ('box', 'dest') THEN 'kind'
        WHEN len(f) <> CASE kind WHEN 'box' THEN 8 ELSE 7 END THEN 'field_count'
        WHEN f[1] IS NULL OR f[6] IS NULL OR f[7] IS NULL THEN 'missing'
        WHEN try_cast(f[6] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM f[6] OR length(f[6]) <> 19
            THEN 'bad_time'
        END AS reject_reason
    FROM cut
)
SELECT load_id, line_no, kind, f[1] AS lpn, f[2] AS product, f[3] AS product_owner, f[4] AS to_loc,
       f[5] AS from_loc, f[6]::TIMESTAMP AS moved_at, f[7] AS username, f[8] AS qa_mark,
       reject_reason
FROM (SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN f END AS f) FROM judged)
