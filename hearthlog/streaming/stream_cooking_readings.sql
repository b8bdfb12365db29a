SELECT mission_id, line_no, ts, temp_c, start_time, stop_time
FROM parse_readings JOIN tagged_cooking USING (mission_id)
WHERE date_trunc('minute', ts) BETWEEN date_trunc('minute', least(start_time, stop_time))
                                   AND date_trunc('minute', greatest(start_time, stop_time))
