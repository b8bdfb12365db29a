WITH runs AS (
    SELECT *, count(*) FILTER (temp_c != previous_temp) OVER (PARTITION BY mission_id ORDER BY ts) AS run
    FROM reading_neighbours
)
SELECT mission_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, min(temp_c) AS temp_c
FROM runs
GROUP BY mission_id, run
HAVING n_readings >= 12 AND run_end >= run_start + INTERVAL 60 MINUTE
