-- Daily counts of valid scans by both readings of their time.
WITH valid AS (FROM ${stored_scans} WHERE is_valid),
readings AS (
    SELECT login, moved_at AS clock, false AS converted FROM valid
    UNION ALL
    SELECT login, (moved_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Santiago', true FROM valid
)
SELECT login AS username, clock::DATE AS work_day,
       count(*) FILTER (NOT converted) AS moves_as_written,
       count(*) FILTER (converted) AS moves_if_utc, moves_if_utc - moves_as_written AS difference
FROM readings WHERE hour(clock) < 19 GROUP BY login, work_day
