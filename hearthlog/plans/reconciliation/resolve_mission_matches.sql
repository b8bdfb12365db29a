WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (ORDER BY id_edits, days_apart, mission_id, hhid, set_no) AS turn,
           dense_rank() OVER (ORDER BY irc, hhid, set_no) AS deployment
    FROM suggest_mission_matches
), walk (turn, accepted, taken_missions, taken_deployments) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT queue.turn,
           NOT list_contains(taken_missions, mission_id) AND NOT list_contains(taken_deployments, deployment) AS free,
           if(free, list_append(taken_missions, mission_id), taken_missions),
           if(free, list_append(taken_deployments, deployment), taken_deployments)
    FROM walk JOIN queue ON queue.turn = walk.turn + 1
)
SELECT mission_id, irc, hhid, set_no, id_edits, days_apart
FROM queue JOIN walk USING (turn)
WHERE accepted
