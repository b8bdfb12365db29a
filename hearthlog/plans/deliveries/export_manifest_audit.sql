WITH present AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$') AS file_name,
           count(*) FILTER (row_no > 0) AS n, count(*) FILTER (len(cells) != len(header)) AS ragged
    FROM logger_files LEFT JOIN logger_records USING (file_path)
    GROUP BY file_path
), listed AS (
    SELECT folder, unnest(['missions.csv', 'events.csv']) AS file_name, true AS selected FROM present
    UNION
    SELECT folder, file_name, selected FROM logger_catalogs
)
SELECT folder, file_name,
       CASE WHEN selected IS NULL THEN 'stray' WHEN NOT selected THEN 'other_study'
            WHEN n IS NULL THEN 'missing' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS state,
       CASE WHEN selected THEN n END AS n_records,
       CASE WHEN selected THEN ragged END AS ragged_records
FROM present FULL JOIN listed USING (folder, file_name)
WHERE selected OR n IS NOT NULL
