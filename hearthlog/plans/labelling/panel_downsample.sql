SELECT DISTINCT irc, hhid, stove_type, mission_id, line_no, local_ts, temp_c, event
FROM panel_series
WHERE local_ts IS NOT NULL AND temp_c IS NOT NULL
WINDOW in_hour AS (PARTITION BY irc, hhid, stove_type, mission_id, date_trunc('hour', local_ts))
QUALIFY line_no IN (
    first(line_no) OVER (in_hour ORDER BY local_ts, line_no),
    first(line_no) OVER (in_hour ORDER BY local_ts DESC, line_no),
    first(line_no) OVER (in_hour ORDER BY temp_c, line_no),
    first(line_no) OVER (in_hour ORDER BY temp_c DESC, line_no)
)
