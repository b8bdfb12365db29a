SELECT mission_id, ts::DATE AS reading_date, count(*) AS n_readings,
       min(temp_c) AS min_temp, max(temp_c) AS max_temp, avg(temp_c) AS mean_temp
FROM distinct_readings
GROUP BY ALL
