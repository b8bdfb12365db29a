-- Each distinct reading with the one before and the one after it.
SELECT mission_id, ts, temp_c,
       lag(ts) OVER in_time AS previous_ts, lag(temp_c) OVER in_time AS previous_temp,
       lead(ts) OVER in_time AS next_ts, lead(temp_c) OVER in_time AS next_temp,
       coalesce(ts <= previous_ts + INTERVAL 30 MINUTE, false) AS previous_is_near,
       coalesce(next_ts <= ts + INTERVAL 30 MINUTE, false) AS next_is_near
FROM distinct_readings
WINDOW in_time AS (PARTITION BY mission_id ORDER BY ts)
