SELECT mission_id, event_kind, start_time, stop_time, 'delivered' AS origin
FROM ingest_event_export
WHERE mission_id IS NOT NULL
QUALIFY folder = max(folder) OVER (PARTITION BY mission_id)
UNION ALL
SELECT mission, event_kind, ${utc(start_time)}, ${utc(stop_time)}, 'stored'
FROM device_events
WHERE NOT EXISTS (SELECT 1 FROM ingest_event_export WHERE mission_id = mission)
