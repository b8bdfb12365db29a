SELECT mission_id, ts, line_no, temp_c, count(*) OVER instant AS copies
FROM parse_readings
WHERE problem IS NULL
WINDOW instant AS (PARTITION BY mission_id, ts)
QUALIFY line_no = max(line_no) OVER instant
