WITH observed AS (
    SELECT DISTINCT irc, hhid, stove_type, to_minutes(coalesce(utc_offset_minutes, -360)) AS utc_offset,
           (ts + utc_offset)::DATE AS local_date,
           local_date - utc_offset AS day_start, day_start + INTERVAL 1 DAY AS day_end
    FROM serving_missions JOIN distinct_readings USING (mission_id) LEFT JOIN site_clocks USING (irc)
    WHERE ts::DATE >= start_date
)
SELECT o.irc, o.hhid, stove_type, local_date,
       coalesce(sum(epoch_us(least(until, day_end)) - epoch_us(greatest(since, day_start)))
                FILTER (if(stove_type = 'lpg', lpg_on, traditional_on)), 0) / 3.6e9 AS cooking_hours
FROM observed AS o
LEFT JOIN stove_states AS s ON s.irc = o.irc AND s.hhid = o.hhid AND since < day_end AND until > day_start
GROUP BY o.irc, o.hhid, stove_type, local_date
