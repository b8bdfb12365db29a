WITH texts AS (
    SELECT folder, mission_id, row_no, irc, dot_id,
           cells[list_position(header, 'timestamp')] AS ts_text, cells[list_position(header, 'value')] AS value_text
    FROM logger_records JOIN logger_catalogs USING (folder, file_name)
    WHERE selected AND row_no > 0
), typed AS (
    SELECT *, ${instant(ts_text)} AS ts, ${decimal(value_text)} AS temp_c FROM texts
)
SELECT folder, mission_id, row_no, irc, dot_id, ts, temp_c,
       max(try_cast(ts_text[:10] AS DATE)) FILTER (row_no = 1 AND ts IS NOT NULL)
           OVER (PARTITION BY folder, mission_id) AS dot_date
FROM typed
