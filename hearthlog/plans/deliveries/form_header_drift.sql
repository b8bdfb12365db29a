WITH known AS (
    SELECT list(column_name) AS known
    FROM (DESCRIBE SELECT * EXCLUDE (file_path, row_no) FROM form_records)
), found AS (
    SELECT file_path, coalesce(list_distinct(any_value(header)), []) AS found
    FROM form_files LEFT JOIN delivered_form_records USING (file_path)
    GROUP BY ALL
)
SELECT file_path, len(found)::INT AS n_columns,
       list_sort([name FOR name IN known IF NOT list_contains(found, name)]) AS missing_columns,
       list_sort([name FOR name IN found IF NOT list_contains(known, name)]) AS extra_columns,
       list_has_all(found, ['hhid', 'study_event', 'h40_date', 'h40_date_v2']) AS usable
FROM (SELECT *, (SELECT known FROM known) AS known FROM found)
