WITH detailed AS (
    SELECT a.*, step_time, dot_continue
    FROM label_steps AS a JOIN tidy_forms AS b
      ON (a.irc, a.hhid, a.study_event, a.crf_copy, a.slot, a.step)
         IS NOT DISTINCT FROM (b.irc, b.hhid, b.study_event, b.crf_copy, b.slot, b.step)
), sightings AS (
    SELECT *, CASE dot_continue WHEN '1' THEN true WHEN '0' THEN false ELSE step != 'stop' END AS stays
    FROM (${device_tokens(detailed)})
    WHERE hhid IS NOT NULL AND dot_id IS NOT NULL
), last_steps AS (
    SELECT *
    FROM sightings
    QUALIFY crf_date = max(crf_date) OVER (PARTITION BY irc, dot_id)
        AND row_number() OVER (
                PARTITION BY irc, hhid, dot_id
                ORDER BY crf_date DESC, coalesce(step_date, crf_date) DESC,
                         coalesce(lpad(step_time, 5, '0'), if(step = 'stop', '24:00', '')) DESC, set_no DESC, stays) = 1
)
SELECT irc, hhid, dot_id, crf_date AS last_seen, (as_of - crf_date - 15)::INT AS days_overdue
FROM last_steps JOIN (SELECT irc, max(file_date) AS as_of FROM form_versions GROUP BY irc) USING (irc)
WHERE stays AND days_overdue > 0
