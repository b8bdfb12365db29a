SELECT mission_id, count(*) AS n_lines, count(problem) AS n_unreadable,
       max(ts) FILTER (problem IS NULL) AS last_ts,
       last(temp_c ORDER BY ts, line_no) FILTER (problem IS NULL) AS last_temp,
       max(${utc(loaded_at)}) AS last_loaded_at,
       max(epoch_us(loaded_at) - epoch_us(ts)) FILTER (problem IS NULL) / 3.6e9 AS max_delay_hours
FROM parse_readings JOIN raw_readings USING (mission_id, line_no)
GROUP BY ALL
