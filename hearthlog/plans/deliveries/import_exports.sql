SELECT 'missions' AS output_name, count(DISTINCT mission_id) AS row_count FROM logger_catalogs
UNION ALL SELECT 'raw_readings', count(*)
          FROM (FROM ingest_logger_export QUALIFY folder = max(folder) OVER (PARTITION BY mission_id))
UNION ALL SELECT 'device_events', count(*) FROM replace_mission_events WHERE origin = 'delivered'
UNION ALL SELECT 'form_records', count(DISTINCT (file_path, row_no)) FROM ingest_form_exports
UNION ALL SELECT 'id_corrections', count(*) FROM id_corrections
UNION ALL SELECT 'site_clocks', count(*) FROM site_clocks
