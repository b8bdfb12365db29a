-- The CSV records of the delivered logger files. Row 0 is the header.
SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$') AS file_name, *
FROM (${csv_records(logger_files)})
