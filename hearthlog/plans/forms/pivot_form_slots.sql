WITH fields AS (
    SELECT irc, hhid, study_event, crf_copy, slot, field, count(*) AS n_cells,
           CASE WHEN count(DISTINCT cell) = 1 THEN min(cell) END AS agreed
    FROM unpivot_form_fields JOIN form_versions USING (file_path, row_no)
    GROUP BY ALL
)
SELECT irc, hhid, study_event, crf_copy, slot,
       max(agreed) FILTER (field = 'visit') AS visit,
       max(agreed) FILTER (field = 'dot') AS dot,
       max(agreed) FILTER (field = 'stove') AS stove,
       max(agreed) FILTER (field = 'area') AS area,
       max(agreed) FILTER (field = 'dot_continue') AS dot_continue,
       max(agreed) FILTER (field = 'ins_date') AS ins_date,
       max(agreed) FILTER (field = 'ins_time') AS ins_time,
       max(agreed) FILTER (field = 'dl_date') AS dl_date,
       max(agreed) FILTER (field = 'dl_time') AS dl_time,
       max(agreed) FILTER (field = 'stop_date') AS stop_date,
       max(agreed) FILTER (field = 'stop_time') AS stop_time,
       count(*) FILTER (n_cells > 1)::INT AS repeated_fields,
       coalesce(list(field ORDER BY field) FILTER (agreed IS NULL), []) AS conflicts
FROM fields
GROUP BY ALL
