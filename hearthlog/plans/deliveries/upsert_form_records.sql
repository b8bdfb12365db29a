WITH candidates AS (
    SELECT irc, hhid, study_event, file_path, row_no, file_date,
           count(cell) + count(DISTINCT hhid) + count(DISTINCT study_event) AS filled, false AS delivered
    FROM form_cells
    WHERE version_no = versions
    GROUP BY ALL
    UNION ALL
    SELECT irc, max(cell) FILTER (column_name = 'hhid'), max(cell) FILTER (column_name = 'study_event'),
           file_path, row_no, file_date, count(*), true
    FROM ingest_form_exports
    GROUP BY ALL
)
SELECT irc, hhid, study_event, file_path, row_no, file_date, filled::INT AS filled_cells,
       CASE WHEN bool_and(delivered) OVER record THEN 'inserted' WHEN delivered THEN 'replaced' ELSE 'kept' END
           AS outcome
FROM candidates
WINDOW record AS (PARTITION BY irc, hhid, study_event)
QUALIFY row_number() OVER (record ORDER BY file_date DESC NULLS LAST, file_path DESC, row_no DESC, delivered DESC) = 1
