WITH typed AS (
    SELECT mission_id, line_no, ${instant(ts_text)} AS ts, ${decimal(value_text)} AS temp_c
    FROM raw_readings
)
SELECT *,
       CASE WHEN ts IS NULL AND temp_c IS NULL THEN 'both'
            WHEN ts IS NULL THEN 'time'
            WHEN temp_c IS NULL THEN 'value' END AS problem
FROM typed
