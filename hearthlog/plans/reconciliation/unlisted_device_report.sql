SELECT irc, dot_id, count(*) AS n
FROM mission_tokens AS m
WHERE NOT EXISTS (SELECT 1 FROM deployment_tokens AS d WHERE d.dot_id IS NOT DISTINCT FROM m.dot_id)
GROUP BY ALL
