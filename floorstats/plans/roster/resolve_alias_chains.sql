-- Every alias followed link by link until it ends or comes back to a name it has passed.
WITH RECURSIVE links AS (
    SELECT upper(alias_name) AS name, min(upper(username)) AS target FROM worker_aliases
    WHERE upper(alias_name) <> upper(username) GROUP BY ALL
), walks AS (
    SELECT name AS origin, target AS username, [name] AS passed FROM links
    UNION ALL
    SELECT origin, target, list_append(passed, name) FROM walks JOIN links ON name = username
    WHERE NOT list_contains(passed, name)
)
SELECT name AS alias_name, target AS first_hop, username AS final_username,
       len(passed)::INT AS hops,
       status AS final_status, origin IS NULL AS loops
FROM links
LEFT JOIN (FROM walks WHERE username NOT IN (SELECT name FROM links)) ON origin = name
LEFT JOIN ${workers_by_login} USING (username)
