SELECT d.irc, hhid, d.dot_id, set_no, stove, mission_id, downloads, d.start_date, last_date, n_readings
FROM build_deployments AS d
LEFT JOIN study_missions AS m
  ON d.irc = m.irc AND d.start_date = m.start_date AND d.dot_id IS NOT DISTINCT FROM m.dot_id
