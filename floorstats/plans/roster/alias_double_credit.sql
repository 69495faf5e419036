-- What aliases that differ only in case grant beyond what is due.
WITH doubled AS (
    SELECT upper(alias_name) AS alias_name, count(*) AS alias_rows,
           count(DISTINCT upper(username)) AS targets
    FROM worker_aliases GROUP BY ALL HAVING count(*) > 1
)
SELECT doubled.*, count(typed_name) AS mentions, coalesce(sum(credit), 0)::BIGINT AS pallets_due,
       pallets_due * alias_rows AS pallets_granted, pallets_granted - pallets_due AS excess
FROM doubled LEFT JOIN ${log_mentions} ON upper(typed_name) = alias_name
GROUP BY alias_name, alias_rows, targets
