SELECT *
FROM detect_heat_events AS heat
WHERE NOT EXISTS (
    SELECT 1 FROM expand_event_minutes
    WHERE mission_id = heat.mission_id AND minute_ts BETWEEN date_trunc('minute', event_start) AND event_end
)
