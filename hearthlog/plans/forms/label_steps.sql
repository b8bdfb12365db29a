WITH corrected AS (
    SELECT irc, hhid, study_event, crf_copy, slot, step, crf_date,
           coalesce((SELECT arg_min(new_dot_id, rule_no) FROM id_corrections AS fix
                     WHERE fix.irc = steps.irc AND fix.dot_id = steps.dot_id AND fix.crf_date = steps.crf_date),
                    steps.dot_id) AS dot_id,
           stove, step_date
    FROM tidy_forms AS steps
), numbered AS (
    SELECT *, count(*) FILTER (step = 'ins') OVER (
               PARTITION BY irc, hhid
               ORDER BY dot_id, crf_date, list_position(['ins', 'dl', 'stop'], step), study_event, crf_copy, slot
           ) AS set_no
    FROM corrected
)
SELECT *, bool_or(step = 'dl') OVER (PARTITION BY irc, hhid, dot_id, set_no) AS expect_data
FROM numbered
