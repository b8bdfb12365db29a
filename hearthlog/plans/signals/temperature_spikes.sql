SELECT mission_id, ts, temp_c,
       CASE WHEN temp_c - greatest(previous_temp, next_temp) > 100 THEN 'up'
            WHEN least(previous_temp, next_temp) - temp_c > 100 THEN 'down' END AS direction,
       (previous_temp + next_temp) / 2 AS replacement_c
FROM reading_neighbours
WHERE previous_is_near AND next_is_near AND direction IS NOT NULL
