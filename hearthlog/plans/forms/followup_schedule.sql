WITH dated AS (
    SELECT *, min(crf_date) OVER household AS first_visit,
           CASE WHEN bool_and(crf_date IS NOT NULL) OVER household THEN max(crf_date) OVER household END AS most_recent
    FROM tidy_forms
    WINDOW household AS (PARTITION BY hhid)
), listed AS (
    SELECT hhid, first_visit, most_recent,
           coalesce(list(DISTINCT if(most_recent IS NULL, NULL, dot_id))
                    FILTER (step != 'stop' AND (most_recent IS NULL OR crf_date = most_recent)), []) AS devices
    FROM dated
    GROUP BY ALL
)
SELECT hhid, first_visit, most_recent, most_recent + 15 AS next_check, len(devices) AS active_devices,
       coalesce(array_to_string([coalesce(id, 'NA') FOR id IN list_sort(devices, 'ASC', 'NULLS LAST')], '; '), '')
           AS device_list
FROM listed
