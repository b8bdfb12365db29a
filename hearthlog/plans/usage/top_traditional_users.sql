WITH households AS (
    SELECT irc, hhid, count(*) FILTER (stove_type = 'traditional') AS observed_days,
           avg(cooking_hours) FILTER (stove_type = 'traditional') AS hours_per_day
    FROM daily_household_cooking
    GROUP BY ALL
    HAVING bool_or(stove_type = 'lpg') AND observed_days >= 3 AND hours_per_day > 0
)
SELECT irc, (row_number() OVER (PARTITION BY irc ORDER BY round(hours_per_day, 6) DESC, hhid))::INT AS rank_no,
       hhid, observed_days, hours_per_day
FROM households
QUALIFY rank_no <= 10
