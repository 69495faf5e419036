-- Each worker's weekly totals and rate.
WITH daily AS ${dated_productivity}
FROM ${weeks_of_daily}
