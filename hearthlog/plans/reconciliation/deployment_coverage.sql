SELECT d.irc, d.hhid, d.dot_id, d.set_no, d.stove, count(DISTINCT pair.mission_id) AS n_missions,
       d.last_date - d.start_date + 1 AS planned_days, count(DISTINCT reading_date) AS covered_days,
       covered_days / planned_days AS coverage
FROM build_deployments AS d
LEFT JOIN reconcile_canonical AS pair
  ON pair.irc = d.irc AND pair.hhid = d.hhid AND pair.old_id = d.dot_id AND pair.set_no = d.set_no
 AND pair.stove IS NOT DISTINCT FROM d.stove AND pair.dot_id IS NOT NULL
LEFT JOIN (SELECT DISTINCT mission_id, ts::DATE AS reading_date FROM distinct_readings) AS seen
  ON seen.mission_id = pair.mission_id AND reading_date BETWEEN d.start_date AND d.last_date
WHERE d.hhid IS NOT NULL AND d.start_date IS NOT NULL
GROUP BY d.irc, d.hhid, d.dot_id, d.set_no, d.stove, d.start_date, d.last_date
