SELECT irc, hhid, study_event, file_path, row_no, file_date, versions
FROM form_versions
WHERE version_no = versions
