SELECT DISTINCT mission_id, ts, temp_c, irc, dot_id
FROM parse_readings JOIN clean_missions USING (mission_id)
WHERE problem IS NULL
