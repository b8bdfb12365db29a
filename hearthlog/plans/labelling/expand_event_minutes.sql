SELECT mission_id,
       unnest(generate_series(date_trunc('minute', least(start_time, stop_time)),
                              date_trunc('minute', greatest(start_time, stop_time)),
                              INTERVAL 1 MINUTE)) AS minute_ts
FROM tagged_cooking
