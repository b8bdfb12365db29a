SELECT irc, hhid, line.mission_id, line.line_no, dot_id, if(contains(stove, 'gas'), 'lpg', 'traditional') AS stove_type,
       line.ts, line.temp_c, event, run_id
FROM tag_readings JOIN line_labels AS line USING (mission_id, line_no)
LEFT JOIN expand_event_minutes AS m ON m.mission_id = line.mission_id AND minute_ts = date_trunc('minute', line.ts)
