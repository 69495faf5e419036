-- The daily rows that have a day, with its bonus period.
SELECT *, year(work_day - 15)::INT AS bonus_year, month(work_day - 15)::INT AS bonus_month
FROM ${daily_productivity} WHERE work_day IS NOT NULL
