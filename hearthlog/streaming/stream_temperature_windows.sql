SELECT mission_id, date_trunc('hour', ts) AS window_start, count(*) AS n_lines, count(temp_c) AS n_valid,
       count(*) FILTER (temp_c > 50) AS n_hot,
       min(temp_c) AS min_temp, max(temp_c) AS max_temp, avg(temp_c) AS mean_temp
FROM parse_readings
WHERE ts IS NOT NULL
GROUP BY ALL
