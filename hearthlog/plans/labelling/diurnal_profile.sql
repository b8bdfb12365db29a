WITH once AS (
    SELECT DISTINCT irc, stove_type, mission_id, line_no, event, temp_c,
           ts + to_minutes(coalesce(utc_offset_minutes, -360)) AS local_ts
    FROM label_readings LEFT JOIN site_clocks USING (irc)
    WHERE hhid IS NOT NULL AND ts IS NOT NULL AND temp_c IS NOT NULL
)
SELECT irc, stove_type, (hour(local_ts) * 60 + minute(local_ts) // 5 * 5)::INT AS minute_of_day, count(*) AS n_readings,
       avg((event = 'cooking')::INT) AS cooking_share, avg(temp_c) AS mean_temp
FROM once
GROUP BY ALL
