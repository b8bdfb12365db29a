-- Every cell of every version, null or not.
SELECT *
FROM form_versions
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (
        COLUMNS(* EXCLUDE (irc, hhid, study_event, file_date, file_path, row_no, version_no, versions))
    )
)
