-- Each line of the study once, with its label and run.
WITH labelled AS (
    SELECT mission_id, line_no, ts, if(temp_c < 1, 1, temp_c) AS temp_c,
           if(EXISTS (SELECT 1 FROM expand_event_minutes
                      WHERE mission_id = line.mission_id AND minute_ts = date_trunc('minute', line.ts)),
              'cooking', 'normal') AS event
    FROM load_readings AS line
), compared AS (
    SELECT *, event != lag(event, 1, 'normal') OVER (PARTITION BY mission_id ORDER BY line_no) AS changed FROM labelled
)
SELECT * EXCLUDE (changed), count(*) FILTER (changed) OVER (PARTITION BY mission_id ORDER BY line_no) AS run_id
FROM compared
