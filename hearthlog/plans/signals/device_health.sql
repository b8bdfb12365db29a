WITH named AS (
    SELECT id, regexp_replace(lower(dot_name), 'dot[^0-9]', '', 'g') AS dot_id FROM missions
), faults AS (
    SELECT id, count(line_no) AS lines, count(problem) AS unreadable, lines = unreadable AS is_empty,
           bool_or(temp_c < -40 OR temp_c > 2000) IS TRUE AS off_scale, bool_or(ts < '2001-01-01') IS TRUE AS is_reset,
           id IN (SELECT mission_id FROM reading_gaps WHERE gap_start >= '2001-01-01') AS gap,
           id IN (SELECT mission_id FROM stuck_sensor_runs) AS stuck,
           id IN (SELECT mission_id FROM temperature_spikes) AS spike
    FROM missions LEFT JOIN parse_readings ON id = mission_id
    GROUP BY id
)
SELECT dot_id, count(*) AS n_missions, sum(lines)::BIGINT AS n_lines,
       sum(unreadable) / nullif(sum(lines), 0) AS unreadable_rate, avg(is_empty::INT) AS empty_rate,
       avg(off_scale::INT) AS off_scale_rate, avg(is_reset::INT) AS reset_rate, avg(gap::INT) AS gap_rate,
       avg(stuck::INT) AS stuck_rate, avg(spike::INT) AS spike_rate,
       avg((is_empty OR off_scale OR is_reset OR gap OR stuck OR spike)::INT) AS fault_rate
FROM (SELECT DISTINCT id, dot_id FROM (${device_tokens(named)})) JOIN faults USING (id)
WHERE dot_id IS NOT NULL
GROUP BY dot_id
