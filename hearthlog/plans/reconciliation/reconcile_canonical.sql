SELECT coalesce(d.irc, m.irc) AS irc, coalesce(d.side, m.side) AS side, coalesce(d.dot_id, m.dot_id) AS dot_id,
       coalesce(d.start_date, m.start_date) AS start_date, d.old_id,
       hhid, set_no, stove, downloads, last_date, mission_id,
       CASE WHEN hhid IS NULL THEN 'unlisted_mission'
            WHEN mission_id IS NULL AND downloads = 0 THEN 'awaiting_download'
            WHEN mission_id IS NULL THEN 'missing_sensor_data'
            ELSE 'matched' END AS status,
       list_position(['matched', 'awaiting_download', 'missing_sensor_data', 'unlisted_mission'], status) AS status_rank
FROM deployment_tokens AS d
FULL JOIN mission_tokens AS m
  ON d.irc = m.irc AND d.start_date = m.start_date
 AND d.side IS NOT DISTINCT FROM m.side AND d.dot_id IS NOT DISTINCT FROM m.dot_id
