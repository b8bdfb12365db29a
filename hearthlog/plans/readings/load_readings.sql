WITH first_lines AS (
    SELECT mission_id, CASE WHEN ts IS NOT NULL THEN try_cast(trim(ts_text, ' ')[:10] AS DATE) END AS dot_date
    FROM parse_readings JOIN raw_readings USING (mission_id, line_no)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY mission_id)
)
SELECT mission_id, line_no, irc, dot_id, mission_name, creator_username, ts, temp_c, dot_date
FROM parse_readings JOIN clean_missions USING (mission_id) JOIN first_lines USING (mission_id)
