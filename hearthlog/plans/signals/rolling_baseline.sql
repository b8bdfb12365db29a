SELECT mission_id, ts, temp_c,
       avg(temp_c) OVER (PARTITION BY mission_id ORDER BY ts RANGE INTERVAL 30 MINUTE PRECEDING) AS smooth_c,
       min(temp_c) OVER (PARTITION BY mission_id ORDER BY ts RANGE INTERVAL 24 HOUR PRECEDING) AS baseline_c,
       temp_c - baseline_c AS excess_c
FROM distinct_readings
