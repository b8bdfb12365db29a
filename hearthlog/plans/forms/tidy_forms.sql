WITH slots AS (
    SELECT irc, hhid, study_event, crf_copy, slot, if(crf_copy = 1, h40_date, h40_date_v2) AS form_date,
           map(list(field), list(cell)) AS cells
    FROM unpivot_form_fields JOIN form_versions USING (file_path, row_no)
    WHERE version_no = versions
    GROUP BY ALL
), steps AS (
    SELECT *, cells[step || '_date'] AS date_text, cells[step || '_time'] AS step_time
    FROM (SELECT *, unnest(['ins', 'dl', 'stop']) AS step FROM slots)
)
SELECT irc, hhid, study_event, crf_copy, slot, step, ${date(form_date)} AS crf_date,
       cells['dot'] AS dot_id, cells['stove'] AS stove, cells['area'] AS area, cells['dot_continue'] AS dot_continue,
       ${date(date_text)} AS step_date, step_time
FROM steps
WHERE date_text IS NOT NULL OR step_time IS NOT NULL
