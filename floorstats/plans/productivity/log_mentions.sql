-- Each person whom a log line credits, with the amount.
SELECT work_day, upper(flow) AS flow, client, pallets, credited_as, typed_name,
       coalesce(pallets, 0)::BIGINT * CASE WHEN special THEN 2 ELSE 1 END AS credit
FROM (
    SELECT *, upper(flow) = 'OUT' AND upper(client) = 'EASY' AS special
    FROM manual_log UNPIVOT (typed_name FOR credited_as IN (received_by, dispatched_by))
)
WHERE special OR upper(flow) = CASE credited_as WHEN 'received_by' THEN 'OUT' ELSE 'IN' END
