WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY irc, hhid, stove_type, dot_id, local_date
                                 ORDER BY local_ts, mission_id, line_no) AS point_no
    FROM panel_series
    WHERE local_ts IS NOT NULL
)
SELECT irc, hhid, stove_type, dot_id, local_date, ceil(point_no / 10000)::BIGINT AS part_no,
       list({local_ts: local_ts, mission_id: mission_id, line_no: line_no, temp_c: temp_c, event: event}
            ORDER BY point_no) AS points
FROM numbered
GROUP BY ALL
