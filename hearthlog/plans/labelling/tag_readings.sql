SELECT mission_id, line_no, hhid, set_no, stove, line.irc, line.dot_id, dot_date, ts, temp_c
FROM load_readings AS line
LEFT JOIN build_deployments AS d
  ON d.irc = line.irc AND d.dot_id IS NOT DISTINCT FROM line.dot_id AND start_date IS NOT DISTINCT FROM dot_date
