WITH probed AS (
    SELECT *, cells[list_position(header, 'probe')] AS probe,
           [{column_name: name, cell: cells[list_position(header, name)]}
            FOR name IN list_sort(list_distinct(header)) IF name != 'timestamp' AND name != 'value'] AS extras
    FROM (SELECT *, mission_id || '.csv' AS file_name FROM ingest_logger_export)
    JOIN logger_records USING (folder, file_name, row_no)
    WHERE ts IS NOT NULL AND temp_c IS NOT NULL
)
SELECT mission_id, probe, ts, folder, row_no, temp_c, count(*) OVER reading AS copies,
       [extra FOR extra IN extras IF extra.cell IS NOT NULL] AS extra_cells
FROM probed
WINDOW reading AS (PARTITION BY mission_id, probe, ts)
QUALIFY row_number() OVER (reading ORDER BY folder DESC, row_no DESC) = 1
