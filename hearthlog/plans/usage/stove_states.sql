-- Each household's time, cut wherever a session starts or ends, with the stove types that are on.
WITH changes AS (
    SELECT irc, hhid, stove_type, unnest([session_start, session_end]) AS since, unnest([1, -1]) AS change
    FROM serving_missions JOIN merge_cooking_events USING (mission_id)
)
SELECT irc, hhid, since, lead(since) OVER so_far AS until,
       sum(sum(if(stove_type = 'lpg', change, 0))) OVER so_far > 0 AS lpg_on,
       sum(sum(if(stove_type = 'traditional', change, 0))) OVER so_far > 0 AS traditional_on
FROM changes
GROUP BY irc, hhid, since
WINDOW so_far AS (PARTITION BY irc, hhid ORDER BY since)
