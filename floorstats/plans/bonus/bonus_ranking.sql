-- Each worker's totals and rank in every bonus period.
SELECT *, rank() OVER (PARTITION BY bonus_year, bonus_month ORDER BY total_moves DESC) AS bonus_rank
FROM (
    SELECT bonus_year, bonus_month, username, full_name, job_role, count(*) AS days,
           sum(COLUMNS('_moves$|^pallets_'))::BIGINT AS "\0"
    FROM ${dated_productivity} GROUP BY ALL
)
