WITH lines AS (
    SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY line_no) AS written_before,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY mission_id ORDER BY ts))) / 1e6 AS step
    FROM parse_readings
)
SELECT mission_id, count(*) AS n_rows, count(*) - count(ts) AS bad_times, count(*) - count(temp_c) AS bad_values,
       count(*) FILTER (temp_c < 1) AS below_floor, count(*) FILTER (temp_c > 2000) AS above_scale,
       count(ts) - count(DISTINCT ts) AS repeated_times, count(*) FILTER (ts < written_before) AS backward_steps,
       median(step) FILTER (step > 0) AS median_step_seconds
FROM lines
GROUP BY ALL
