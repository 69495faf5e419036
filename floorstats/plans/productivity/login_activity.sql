-- The four measures of every login and day.
WITH scanned AS (
    SELECT login AS username, work_day, count(*) FILTER (kind = 'box') AS box_moves,
           count(*) FILTER (kind = 'dest') AS dest_moves
    FROM ${stored_scans} WHERE in_shift AND is_valid GROUP BY ALL
), logged AS (
    SELECT username, work_day,
           sum(credit) FILTER (flow = 'OUT' AND work_day IS NOT NULL) AS pallets_out,
           sum(credit) FILTER (flow = 'IN' AND work_day IS NOT NULL) AS pallets_in
    FROM ${log_credits} GROUP BY ALL
)
SELECT username, work_day, coalesce(COLUMNS('_moves$|^pallets_'), 0)::BIGINT AS "\0"
FROM scanned FULL JOIN logged USING (username, work_day)
