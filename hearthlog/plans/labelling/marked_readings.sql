-- Each distinct reading, and whether a cooking event touches its minute.
SELECT mission_id, ts, temp_c,
       EXISTS (SELECT 1 FROM expand_event_minutes
               WHERE mission_id = reading.mission_id AND minute_ts = date_trunc('minute', reading.ts)) AS is_cooking
FROM distinct_readings AS reading
