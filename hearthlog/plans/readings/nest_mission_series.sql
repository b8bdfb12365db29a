SELECT mission_id, ts::DATE AS reading_date, irc, dot_id, count(*) AS n_readings,
       list({line_no: line_no, ts: ts, temp_c: temp_c} ORDER BY line_no) AS readings
FROM load_readings
GROUP BY ALL
