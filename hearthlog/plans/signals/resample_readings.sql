WITH candidates AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, ts), if(next_is_near, next_ts, ts),
                                     INTERVAL 5 MINUTE)) AS grid_ts
    FROM reading_neighbours
)
SELECT mission_id, grid_ts,
       if(grid_ts = ts, temp_c, temp_c + (next_temp - temp_c) * epoch(grid_ts - ts) / epoch(next_ts - ts)) AS temp_c,
       grid_ts != ts AS interpolated
FROM candidates
WHERE grid_ts = ts OR (grid_ts > ts AND grid_ts < next_ts)
