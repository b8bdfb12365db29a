-- The events tagged as cooking, repeats included.
SELECT mission AS mission_id, ${utc(start_time)} AS start_time, ${utc(stop_time)} AS stop_time
FROM device_events
WHERE event_kind = 'cooking'
