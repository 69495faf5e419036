-- Daily rate against log lines in every bonus period.
SELECT year(work_day - 15)::INT AS bonus_year, month(work_day - 15)::INT AS bonus_month,
       count(*) AS days, avg(x) AS mean_lines, avg(y) AS mean_rate,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
FROM (SELECT *, log_lines::DOUBLE AS x, moves_per_hour::DOUBLE AS y FROM ${daily_trend})
WHERE effective_hours > 0 GROUP BY ALL
