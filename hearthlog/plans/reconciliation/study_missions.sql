SELECT mission_id, irc, dot_id, dot_date AS start_date, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM load_readings AS line
WHERE dot_date >= (SELECT min(start_date) FROM build_deployments WHERE irc = line.irc)
GROUP BY ALL
