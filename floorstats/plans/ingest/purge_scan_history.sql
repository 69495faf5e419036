-- What a purge at the default cutoff removes and keeps, by kind and month.
SELECT kind, date_trunc('month', work_day)::DATE AS month_start, count(*) AS scans_before,
       count(*) FILTER (NOT stays) AS purged, count(*) FILTER (stays) AS kept,
       min(moved_at) FILTER (stays) AS oldest_kept
FROM (SELECT *, work_day >= DATE '2024-11-16' AS stays FROM ${stored_scans})
GROUP BY ALL
