SELECT mission_id, ts AS gap_start, next_ts AS gap_end, (epoch_us(next_ts) - epoch_us(ts)) / 6e7 AS gap_minutes,
       temp_c AS temp_before, next_temp AS temp_after
FROM reading_neighbours
WHERE next_ts IS NOT NULL AND NOT next_is_near
