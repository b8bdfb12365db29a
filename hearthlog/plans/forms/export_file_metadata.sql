SELECT file_path, ${export_site(file_path)} AS irc, ${export_stamp(file_path)} AS file_stamp,
       ${stamp_date(file_stamp)} AS file_date
FROM (SELECT file_path FROM form_records UNION SELECT file_path FROM form_files)
