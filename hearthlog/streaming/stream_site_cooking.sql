WITH windows AS (
    SELECT *, start_time::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM tagged_cooking WHERE start_time < stop_time)
)
SELECT irc, window_start, count(*) AS cooking_events, count(DISTINCT mission_id) AS n_missions,
       sum(epoch_us(stop_time) - epoch_us(start_time)) / 3.6e9 AS cooking_hours
FROM windows JOIN clean_missions USING (mission_id)
GROUP BY ALL
