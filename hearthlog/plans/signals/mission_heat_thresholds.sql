WITH RECURSIVE on_scale AS (
    SELECT mission_id, temp_c FROM distinct_readings WHERE temp_c BETWEEN -40 AND 2000
), search (mission_id, pass, threshold_c, idle_mean, hot_mean, n_idle, n_hot) AS (
    SELECT DISTINCT mission_id, 0, 50::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, -1::BIGINT, -1::BIGINT FROM on_scale
    UNION ALL
    SELECT mission_id, pass + 1, coalesce((idle + hot) / 2, 50), idle, hot, below, above
    FROM (
        SELECT mission_id, pass, n_idle,
               avg(temp_c) FILTER (temp_c <= threshold_c) AS idle, avg(temp_c) FILTER (temp_c > threshold_c) AS hot,
               count(*) FILTER (temp_c <= threshold_c) AS below, count(*) FILTER (temp_c > threshold_c) AS above
        FROM search JOIN on_scale USING (mission_id)
        GROUP BY mission_id, pass, n_idle
    )
    WHERE below != n_idle
)
SELECT * EXCLUDE (pass) FROM search QUALIFY pass = max(pass) OVER (PARTITION BY mission_id)
