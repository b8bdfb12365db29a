SELECT e.mission_id, start_time, stop_time, count(ts) AS n_readings, count(*) FILTER (temp_c > 50) AS n_hot,
       avg(temp_c) AS mean_temp, max(temp_c) AS peak_temp,
       epoch(first(ts ORDER BY temp_c DESC, ts) - start_time) / 60 AS minutes_to_peak,
       max(temp_c) - first(temp_c ORDER BY ts) AS rise_c
FROM (SELECT DISTINCT * FROM tagged_cooking WHERE mission_id IS NOT NULL AND start_time <= stop_time) AS e
LEFT JOIN distinct_readings AS r ON r.mission_id = e.mission_id AND ts BETWEEN start_time AND stop_time
GROUP BY e.mission_id, start_time, stop_time
