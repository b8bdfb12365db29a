WITH periods AS (
    SELECT *, count(*) FILTER (NOT (lpg_on AND traditional_on)) OVER (PARTITION BY irc, hhid ORDER BY since) AS period
    FROM stove_states
    QUALIFY lpg_on AND traditional_on
)
SELECT irc, hhid, min(since) AS overlap_start, max(until) AS overlap_end,
       epoch(overlap_end - overlap_start) / 60 AS overlap_minutes
FROM periods
GROUP BY irc, hhid, period
