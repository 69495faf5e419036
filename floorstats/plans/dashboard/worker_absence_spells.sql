-- The scheduled days between each two successive days of presence.
WITH working AS (SELECT iso_weekday FROM ${weekday_hours} WHERE effective_hours > 0),
returns AS (
    SELECT username, work_day AS back_on,
           lag(work_day) OVER (PARTITION BY username ORDER BY work_day) AS last_seen
    FROM ${daily_productivity} WHERE effective_hours > 0
), skipped AS (
    SELECT username, back_on, last_seen + unnest(range(1, back_on - last_seen))::INT AS day
    FROM returns
)
SELECT username, min(day) AS first_missed, max(day) AS last_missed, count(*) AS days_missed, back_on
FROM skipped WHERE isodow(day) IN (FROM working)
GROUP BY username, back_on HAVING count(*) >= 3
