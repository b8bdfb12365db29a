WITH named AS (
    SELECT *, unnest(list_distinct(header)) AS column_name FROM delivered_form_records WHERE row_no > 0
)
SELECT file_path, row_no, column_name, cells[list_position(header, column_name)] AS cell, irc, file_date
FROM named JOIN export_file_metadata USING (file_path)
WHERE cell IS NOT NULL
