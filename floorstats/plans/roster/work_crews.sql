-- Everyone whom each worker reaches through partners.
WITH RECURSIVE people AS ${workers_by_login},
meanings AS (
    SELECT upper(alias_name) AS name, min(upper(username)) AS meant FROM worker_aliases GROUP BY ALL
), lines AS (
    SELECT work_day, coalesce(r.meant, upper(received_by)) AS a,
           coalesce(d.meant, upper(dispatched_by)) AS b
    FROM manual_log LEFT JOIN meanings AS r ON r.name = upper(received_by)
    LEFT JOIN meanings AS d ON d.name = upper(dispatched_by)
), pairs AS (
    SELECT a, b FROM (FROM lines UNION ALL SELECT work_day, b, a FROM lines)
    WHERE a <> b AND a IN (SELECT username FROM people) AND b IN (SELECT username FROM people)
    GROUP BY ALL HAVING count(DISTINCT work_day) >= 3
), reach AS (
    SELECT username, username AS other FROM people
    UNION
    SELECT username, b FROM reach JOIN pairs ON a = other
)
SELECT username, min(other) AS crew, count(*) AS crew_size,
       (SELECT count(*) FROM pairs WHERE a = username) AS partners
FROM reach GROUP BY username
