SELECT 'load_readings' AS output_name, count(*) AS row_count FROM load_readings
UNION ALL SELECT 'tidy_forms', count(*) FROM tidy_forms
UNION ALL SELECT 'followup_schedule', count(*) FROM followup_schedule
UNION ALL SELECT 'build_deployments', count(*) FROM build_deployments
UNION ALL SELECT 'site_source_counts', count(*) FROM site_source_counts
UNION ALL SELECT 'unlisted_device_report', count(*) FROM unlisted_device_report
UNION ALL SELECT 'reconciliation_crosstab', count(*) FROM reconciliation_crosstab
UNION ALL SELECT 'download_coverage_counts', count(*) FROM download_coverage_counts
UNION ALL SELECT 'household_usage', count(*) FROM household_usage
UNION ALL SELECT 'usage_report', count(*) FROM usage_report
UNION ALL SELECT 'label_readings', count(*) FROM label_readings
UNION ALL SELECT 'panel_series', count(*) FROM panel_series
