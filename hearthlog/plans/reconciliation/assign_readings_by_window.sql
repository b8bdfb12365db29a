WITH candidates AS (
    SELECT DISTINCT m.mission_id, d.hhid, d.old_id, d.set_no, d.stove, d.start_date, d.last_date
    FROM (${device_tokens(clean_missions)}) AS m JOIN deployment_tokens AS d USING (irc, dot_id)
    WHERE d.hhid IS NOT NULL
)
SELECT line.mission_id, line_no, ts, hhid, set_no, stove, count(hhid) OVER reading AS n_candidates
FROM load_readings AS line
LEFT JOIN candidates ON candidates.mission_id = line.mission_id AND ts::DATE BETWEEN start_date AND last_date
WINDOW reading AS (PARTITION BY line.mission_id, line_no)
QUALIFY row_number() OVER (reading ORDER BY start_date DESC, last_date DESC, hhid, set_no, stove) = 1
