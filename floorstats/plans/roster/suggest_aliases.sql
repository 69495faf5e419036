-- Every unmatched name compared with every active login. DuckDB measures distance in bytes, so
-- each character is first replaced by a one-byte code: its first position in the login.
WITH unmatched AS (
    SELECT upper(name) AS typed_name, count(*) AS mentions
    FROM (SELECT unnest([received_by, dispatched_by]) AS name FROM manual_log)
    WHERE name IS NOT NULL AND upper(name) NOT IN (
        SELECT upper(alias_name) FROM worker_aliases UNION SELECT upper(username) FROM workers)
    GROUP BY ALL
), compared AS (
    SELECT typed_name, username, levenshtein(
        array_to_string([chr(1 + strpos(username, c)::INT)
            FOR c IN split(typed_name, '') IF c <> ''], ''),
        array_to_string([chr(1 + strpos(username, c)::INT)
            FOR c IN split(username, '') IF c <> ''], '')
    )::INT AS distance
    FROM unmatched JOIN ${workers_by_login}
      ON status = 'active' AND abs(length(typed_name) - length(username)) <= 2
)
SELECT typed_name, mentions, count(username) AS candidates,
       first(username ORDER BY distance, username) AS username, min(distance) AS distance
FROM unmatched LEFT JOIN (FROM compared WHERE distance <= 2) USING (typed_name)
GROUP BY typed_name, mentions
