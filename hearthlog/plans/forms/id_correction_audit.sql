SELECT rule_no, irc, dot_id, crf_date, new_dot_id, count(step) AS n_steps,
       count(DISTINCT [hhid]) FILTER (step IS NOT NULL) AS n_households,
       CASE WHEN n_steps = 0 THEN 'unused'
            WHEN rule_no = min(rule_no) OVER (PARTITION BY irc, dot_id, crf_date) THEN 'applied'
            ELSE 'shadowed' END AS state
FROM id_corrections LEFT JOIN tidy_forms USING (irc, dot_id, crf_date)
GROUP BY rule_no, irc, dot_id, crf_date, new_dot_id
