SELECT mission_id, run_id, event, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n_readings,
       min(ts) AS run_start, max(ts) AS run_end, max(temp_c) AS peak_temp
FROM line_labels
GROUP BY ALL
