-- Every credit of the log, once per alias that matches its name.
SELECT work_day, flow, client, pallets, credited_as, typed_name,
       upper(coalesce(username, typed_name)) AS username, alias_name IS NOT NULL AS via_alias,
       credit
FROM ${log_mentions} LEFT JOIN worker_aliases ON upper(alias_name) = upper(typed_name)
