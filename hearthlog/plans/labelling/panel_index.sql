SELECT irc, hhid, stove_type, count(*) AS n_points, count(DISTINCT mission_id) AS n_missions,
       count(DISTINCT series) AS n_series, list_sort(list_distinct(list(dot_id))) AS devices,
       min(local_ts) AS first_local_ts, max(local_ts) AS last_local_ts, max(temp_c) AS max_temp,
       avg((event = 'cooking')::INT) AS cooking_share
FROM panel_series
GROUP BY ALL
