SELECT DISTINCT irc, dot_id, a.hhid AS hhid_a, b.hhid AS hhid_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.last_date, b.last_date) AS overlap_end,
       (overlap_end - overlap_start)::INT AS overlap_days
FROM deployment_tokens AS a JOIN deployment_tokens AS b USING (irc, dot_id)
WHERE a.hhid < b.hhid AND a.start_date IS NOT NULL AND b.start_date IS NOT NULL AND overlap_start < overlap_end
