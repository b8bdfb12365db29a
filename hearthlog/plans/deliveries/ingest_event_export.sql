WITH texts AS (
    SELECT folder, row_no,
           cells[list_position(header, 'mission')] AS mission,
           cells[list_position(header, 'event_kind')] AS event_kind,
           cells[list_position(header, 'start_time')] AS start_text,
           cells[list_position(header, 'stop_time')] AS stop_text
    FROM logger_records
    WHERE file_name = 'events.csv' AND row_no > 0
)
SELECT folder, row_no,
       CASE WHEN regexp_full_match(mission, '[0-9]{1,18}') THEN try_cast(mission AS BIGINT) END AS mission_id,
       event_kind, ${instant(start_text)} AS start_time, ${instant(stop_text)} AS stop_time,
       (mission IS NOT NULL AND mission_id IS NULL)::INT
           + (start_text IS NOT NULL AND start_time IS NULL)::INT
           + (stop_text IS NOT NULL AND stop_time IS NULL)::INT AS bad_cells
FROM texts
