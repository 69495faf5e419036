-- Logged pallets and scanned labels per day and client.
WITH records AS (
    SELECT work_day, upper(product_owner) AS client, kind AS source, lpn FROM ${stored_scans}
    UNION ALL BY NAME
    SELECT work_day, upper(client) AS client, upper(flow) AS source, pallets FROM manual_log
    WHERE work_day IS NOT NULL AND upper(flow) IN ('IN', 'OUT')
)
SELECT work_day, client, coalesce(sum(pallets) FILTER (source = 'IN'), 0)::BIGINT AS logged_in,
       coalesce(sum(pallets) FILTER (source = 'OUT'), 0)::BIGINT AS logged_out,
       count(DISTINCT lpn) FILTER (source = 'box') AS box_lpns,
       count(DISTINCT lpn) FILTER (source = 'dest') AS dest_lpns,
       logged_in - box_lpns AS inbound_gap
FROM records GROUP BY work_day, client
