WITH delivered AS (
    SELECT mission_id, ts, last(temp_c ORDER BY folder, row_no) AS new_temp
    FROM ingest_logger_export
    WHERE ts IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT mission_id, ts, coalesce(new_temp, store.temp_c) AS temp_c,
       CASE WHEN store.temp_c IS NULL THEN 'inserted'
            WHEN new_temp != store.temp_c THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM distinct_readings AS store FULL JOIN delivered USING (mission_id, ts)
