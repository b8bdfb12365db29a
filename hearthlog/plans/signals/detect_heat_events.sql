WITH switched AS (
    SELECT *, last_value(CASE WHEN temp_c > 50 THEN true WHEN temp_c < 40 OR NOT previous_is_near THEN false END
                         IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY ts) AS is_on
    FROM reading_neighbours
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_on OR NOT previous_is_near) OVER (PARTITION BY mission_id ORDER BY ts) AS event_no
    FROM switched
    QUALIFY is_on
)
SELECT mission_id, min(ts) AS event_start, max(ts) AS event_end, count(*) AS n_readings, max(temp_c) AS peak_temp
FROM numbered
GROUP BY mission_id, event_no
