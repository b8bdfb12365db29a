WITH repeated AS (
    SELECT DISTINCT if(readings_a < readings_b, mission_a, mission_b) AS mission_id, a.ts, true AS is_duplicate
    FROM duplicate_recordings
    JOIN distinct_readings AS a ON a.mission_id = mission_a
    JOIN distinct_readings AS b ON b.mission_id = mission_b AND a.ts = b.ts AND a.temp_c = b.temp_c
    WHERE if(readings_a < readings_b, mission_b, mission_a) IN (SELECT mission_id FROM clean_missions)
), stuck AS (
    SELECT mission_id, ts, true AS is_stuck
    FROM distinct_readings JOIN stuck_sensor_runs USING (mission_id)
    WHERE ts BETWEEN run_start AND run_end
)
SELECT mission_id, ts, line_no, irc, temp_c,
       CASE WHEN is_duplicate THEN 'duplicate'
            WHEN repaired_ts IS NULL THEN 'undated'
            WHEN is_stuck THEN 'stuck'
            WHEN direction IS NOT NULL THEN 'spike'
            WHEN temp_c < -40 OR temp_c > 2000 THEN 'off_scale'
            ELSE 'ok' END AS verdict,
       repaired_ts AS clean_ts,
       CASE WHEN verdict = 'ok' THEN temp_c
            WHEN verdict = 'spike' AND replacement_c BETWEEN -40 AND 2000 THEN replacement_c END AS clean_c
FROM distinct_readings
JOIN clean_missions USING (mission_id)
JOIN repair_clock_resets USING (mission_id, line_no, ts, temp_c)
LEFT JOIN temperature_spikes USING (mission_id, ts, temp_c)
LEFT JOIN stuck USING (mission_id, ts)
LEFT JOIN repeated USING (mission_id, ts)
