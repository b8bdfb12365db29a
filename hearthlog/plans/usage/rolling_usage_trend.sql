WITH calendar AS (
    SELECT irc, stove_type,
           unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM daily_household_cooking
    GROUP BY irc, stove_type
)
SELECT c.irc, c.stove_type, c.local_date, count(hhid) AS stove_days, count(DISTINCT hhid) AS households,
       avg(cooking_hours) AS hours_per_day
FROM calendar AS c
LEFT JOIN daily_household_cooking AS d
  ON d.irc = c.irc AND d.stove_type = c.stove_type AND d.local_date BETWEEN c.local_date - 14 AND c.local_date
GROUP BY ALL
