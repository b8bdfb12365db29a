WITH proper AS (
    SELECT * FROM tagged_cooking WHERE mission_id IS NOT NULL AND start_time < stop_time
), openings AS (
    SELECT DISTINCT mission_id, start_time AS session_start
    FROM proper AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM proper
        WHERE mission_id = this.mission_id AND start_time < this.start_time AND stop_time >= this.start_time
    )
)
SELECT proper.mission_id, session_start, max(stop_time) AS session_end, count(*) AS n_events,
       epoch(session_end - session_start) / 3600 AS session_hours
FROM proper ASOF JOIN openings ON proper.mission_id = openings.mission_id AND start_time >= session_start
GROUP BY proper.mission_id, session_start
