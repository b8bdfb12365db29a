SELECT (3 - grouping(irc) - grouping(stove_type) - grouping(month_start))::INT AS depth, irc, stove_type, month_start,
       count(DISTINCT (irc, hhid)) AS households, count(*) AS stove_days,
       sum(daily.cooking_hours) AS cooking_hours, avg(daily.cooking_hours) AS hours_per_day
FROM (SELECT *, date_trunc('month', local_date)::DATE AS month_start FROM daily_household_cooking) AS daily
GROUP BY ROLLUP (irc, stove_type, month_start)
HAVING count(*) > 0
