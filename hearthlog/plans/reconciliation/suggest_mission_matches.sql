SELECT m.mission_id, irc, d.hhid, d.set_no,
       levenshtein(m.dot_id, d.dot_id)::INT AS id_edits, abs(m.start_date - d.start_date)::INT AS days_apart
FROM reconcile_canonical AS m JOIN reconcile_canonical AS d USING (irc)
WHERE m.set_no IS NULL AND d.status IN ('awaiting_download', 'missing_sensor_data')
  AND days_apart <= 3 AND id_edits <= 1
QUALIFY row_number() OVER (PARTITION BY m.mission_id, irc, d.hhid, d.set_no ORDER BY id_edits, days_apart) = 1
