WITH hot AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY mission_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM parse_readings
    WHERE ts IS NOT NULL AND temp_c > 50
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY mission_id ORDER BY ts) AS session_no FROM hot
)
SELECT mission_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_lines, max(temp_c) AS peak_temp
FROM numbered
GROUP BY mission_id, session_no
