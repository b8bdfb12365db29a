WITH visits AS (
    SELECT irc, hhid, study_event, crf_copy, crf_date, count(*) FILTER (step = 'ins') AS installs,
           count(*) FILTER (step = 'dl') AS download_steps, count(*) FILTER (step = 'stop') AS stops
    FROM tidy_forms
    GROUP BY ALL
), noted AS (
    SELECT (irc, hhid, study_event, crf_copy) AS visit_key,
           max(cell) FILTER (field = 'visit' AND slot IS NULL) AS visit,
           list({slot: slot, field: field, cell: cell, cell_date: if(contains(field, 'date'), ${date(cell)}, NULL)}
                ORDER BY slot, field, cell) FILTER (slot IS NOT NULL) AS slot_cells
    FROM unpivot_form_fields JOIN form_versions USING (file_path, row_no)
    WHERE version_no = versions
    GROUP BY ALL
), spaced AS (
    SELECT *, (crf_date - (SELECT max(crf_date) FROM visits AS other
                           WHERE other.irc IS NOT DISTINCT FROM visits.irc AND other.hhid = visits.hhid
                             AND other.crf_date < visits.crf_date))::INT AS days_since_previous
    FROM visits
)
SELECT irc, hhid, study_event, crf_copy, crf_date, visit, installs, download_steps, stops,
       coalesce(slot_cells, []) AS slot_cells, days_since_previous,
       if(days_since_previous < 15, 0, days_since_previous - 15) AS days_late
FROM spaced JOIN noted ON visit_key IS NOT DISTINCT FROM (irc, hhid, study_event, crf_copy)
