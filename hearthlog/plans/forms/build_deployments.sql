SELECT irc, hhid, dot_id, set_no, stove, count(*) FILTER (expect_data) AS downloads,
       min(crf_date) AS start_date, max(crf_date) AS last_date
FROM label_steps
GROUP BY ALL
