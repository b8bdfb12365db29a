WITH RECURSIVE uses AS (
    SELECT DISTINCT irc, hhid, dot_id
    FROM deployment_tokens
    WHERE irc IS NOT NULL AND hhid IS NOT NULL AND dot_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.dot_id, b.dot_id AS neighbour FROM uses AS a JOIN uses AS b USING (irc, hhid)
), reach (origin, dot_id) AS (
    SELECT dot_id, dot_id FROM links GROUP BY dot_id HAVING dot_id = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (dot_id) WHERE neighbour > origin
), grouped AS (
    SELECT irc, hhid, dot_id, min(origin) AS group_id FROM uses JOIN reach USING (dot_id) GROUP BY ALL
)
SELECT DISTINCT irc, hhid, group_id,
       count(DISTINCT (irc, hhid)) OVER (PARTITION BY group_id) AS group_households,
       count(DISTINCT dot_id) OVER (PARTITION BY group_id) AS group_devices
FROM grouped
