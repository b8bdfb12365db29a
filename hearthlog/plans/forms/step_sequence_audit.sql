WITH steps AS (
    SELECT *, min(crf_date) FILTER (step = 'stop') OVER (PARTITION BY irc, hhid, dot_id, set_no) AS first_stop
    FROM label_steps
)
SELECT irc, hhid, dot_id, set_no,
       count(*) FILTER (step = 'ins') AS installs,
       count(*) FILTER (step = 'dl') AS download_steps,
       count(*) FILTER (step = 'stop') AS stops,
       count(*) FILTER (crf_date > first_stop) AS after_stop,
       count(*) FILTER (crf_date IS NULL) AS undated,
       count(*) FILTER (step_date != crf_date) AS date_mismatches,
       count(DISTINCT [stove]) AS stove_values,
       installs = 1 AND stops <= 1 AND after_stop = 0 AS in_order
FROM steps
GROUP BY irc, hhid, dot_id, set_no
