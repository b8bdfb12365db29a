-- Every exported version of every record, numbered from the oldest.
WITH named AS (
    SELECT *, ${export_site(file_path)} AS irc, ${export_stamp(file_path)} AS file_stamp,
           ${stamp_date(file_stamp)} AS file_date
    FROM form_records
)
SELECT * EXCLUDE (file_stamp),
       row_number() OVER (record ORDER BY file_date NULLS FIRST, file_path, row_no) AS version_no,
       count(*) OVER record AS versions
FROM named
WINDOW record AS (PARTITION BY irc, hhid, study_event)
