-- Each login's scans, cut wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *, moved_at > lag(moved_at) OVER own + INTERVAL 30 MINUTES AS after_pause
    FROM ${stored_scans} WINDOW own AS (PARTITION BY login ORDER BY moved_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY login ORDER BY moved_at) AS session
    FROM marked
)
SELECT login AS username, min(moved_at) AS started_at, max(moved_at) AS ended_at,
       count(*) FILTER (kind = 'box') AS box_scans, count(*) FILTER (kind = 'dest') AS dest_scans,
       count(DISTINCT lpn) AS lpns
FROM numbered GROUP BY login, session
