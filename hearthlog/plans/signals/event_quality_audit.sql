WITH events AS (
    SELECT *, count(*) AS copies FROM tagged_cooking GROUP BY ALL
), spans AS (
    SELECT mission_id, min(ts) AS first_ts, max(ts) AS last_ts FROM distinct_readings GROUP BY ALL
)
SELECT this.*,
       start_time IS NULL OR stop_time IS NULL AS open_ended,
       coalesce(stop_time < start_time, false) AS reversed,
       NOT EXISTS (SELECT 1 FROM missions WHERE id = this.mission_id) AS unknown_mission,
       coalesce(first_ts IS NULL OR start_time NOT BETWEEN first_ts AND last_ts
                OR stop_time NOT BETWEEN first_ts AND last_ts, false) AS outside_recording,
       EXISTS (SELECT 1 FROM events AS other
               WHERE other.mission_id = this.mission_id
                 AND (other.start_time != this.start_time OR other.stop_time != this.stop_time)
                 AND other.start_time < other.stop_time AND this.start_time < this.stop_time
                 AND other.start_time < this.stop_time AND this.start_time < other.stop_time) AS overlapping
FROM events AS this LEFT JOIN spans USING (mission_id)
