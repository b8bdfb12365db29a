WITH paired AS (
    SELECT irc, hhid, local_date, a.cooking_hours AS lpg, b.cooking_hours AS traditional
    FROM daily_household_cooking AS a JOIN daily_household_cooking AS b USING (irc, hhid, local_date)
    WHERE a.stove_type = 'lpg' AND b.stove_type = 'traditional'
), gas_days AS (
    SELECT irc, hhid, local_date - (row_number() OVER (PARTITION BY irc, hhid ORDER BY local_date))::INT AS streak
    FROM paired
    WHERE lpg > 0 AND traditional = 0
), streaks AS (
    SELECT irc, hhid, count(*) AS n FROM gas_days GROUP BY irc, hhid, streak
)
SELECT irc, hhid,
       count(*) FILTER (lpg > 0 AND traditional = 0) AS lpg_only_days,
       count(*) FILTER (lpg = 0 AND traditional > 0) AS traditional_only_days,
       count(*) FILTER (lpg > 0 AND traditional > 0) AS both_days,
       count(*) FILTER (lpg = 0 AND traditional = 0) AS idle_days,
       sum(lpg) / nullif(sum(lpg + traditional), 0) AS lpg_share,
       (SELECT coalesce(max(n), 0) FROM streaks WHERE irc = paired.irc AND hhid = paired.hhid) AS longest_lpg_streak
FROM paired
GROUP BY irc, hhid
