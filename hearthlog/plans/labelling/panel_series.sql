SELECT irc, hhid, stove_type, mission_id, line_no, dot_id, event,
       ts - INTERVAL 6 HOUR AS local_ts,
       local_ts::DATE AS local_date,
       DATE '2018-01-01' + time_bucket(INTERVAL 5 MINUTE, local_ts)::TIME AS overlay_ts,
       coalesce(dot_id, 'NA') || ' ' || coalesce(local_date::VARCHAR, 'NA') AS series,
       temp_c, log10(temp_c) AS log10_temp, 50::DOUBLE AS guide_c
FROM label_readings
WHERE irc IS NOT NULL AND hhid IS NOT NULL
