WITH pairs AS (
    SELECT mission_id, lag(temp_c) OVER in_time AS earlier, epoch(ts - lag(ts) OVER in_time) / 60 AS minutes,
           (temp_c + earlier) / 2 AS x, (temp_c - earlier) / minutes AS y
    FROM marked_readings
    WINDOW in_time AS (PARTITION BY mission_id ORDER BY ts)
    QUALIFY minutes <= 30 AND temp_c BETWEEN 40 AND 2000 AND earlier BETWEEN 40 AND 2000
        AND NOT is_cooking AND NOT lag(is_cooking) OVER in_time
)
SELECT mission_id, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN slope < -1e-6 THEN ln(2) / -slope END AS half_life_minutes
FROM pairs
GROUP BY mission_id
HAVING n_pairs >= 10 AND count(DISTINCT x) > 1
