-- The ranking beside one without the scans that first came on or after the closing 17th.
WITH late AS (
    SELECT year(work_day - 15) AS bonus_year, month(work_day - 15) AS bonus_month,
           login AS username,
           count(*) AS scans
    FROM ${stored_scans} WHERE in_shift AND is_valid AND loaded_at >= last_day(work_day - 15) + 17
    GROUP BY ALL
)
SELECT bonus_year, bonus_month, username, total_moves, bonus_rank, coalesce(scans, 0) AS late_moves,
       total_moves - late_moves AS moves_at_close,
       rank() OVER (PARTITION BY bonus_year, bonus_month ORDER BY moves_at_close DESC)
           AS rank_at_close
FROM ${bonus_ranking} LEFT JOIN late USING (bonus_year, bonus_month, username)
