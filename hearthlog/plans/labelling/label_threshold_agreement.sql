SELECT irc, threshold_c,
       count(*) FILTER (temp_c > threshold_c AND is_cooking) AS hot_cooking,
       count(*) FILTER (temp_c > threshold_c AND NOT is_cooking) AS hot_normal,
       count(*) FILTER (temp_c <= threshold_c AND is_cooking) AS cold_cooking,
       count(*) FILTER (temp_c <= threshold_c AND NOT is_cooking) AS cold_normal,
       2 * hot_cooking / nullif(2 * hot_cooking + hot_normal + cold_cooking, 0) AS f1
FROM marked_readings
JOIN (SELECT mission_id, irc, unnest(generate_series(30, 150, 5))::INT AS threshold_c FROM clean_missions)
USING (mission_id)
GROUP BY irc, threshold_c
