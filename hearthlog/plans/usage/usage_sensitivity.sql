WITH harmonized AS (
    SELECT irc, hhid, stove, start_date, last_date, mission_id FROM reconcile_canonical
), variants AS (
    SELECT 1 AS variant_no, 'as_published' AS variant, irc, hhid, stove, start_date, last_date, mission_id
    FROM reconcile_strict
    UNION ALL SELECT 2, 'harmonized_ids', * FROM harmonized
    UNION ALL SELECT 3, 'listed_households_only', * FROM harmonized WHERE hhid IS NOT NULL
    UNION ALL SELECT DISTINCT 4, 'paired_devices_once', * FROM harmonized WHERE hhid IS NOT NULL
    UNION ALL SELECT DISTINCT 5, 'overlaps_merged', * FROM harmonized WHERE hhid IS NOT NULL
), merged AS (
    SELECT mission_id, sum(session_hours) AS merged_hours FROM merge_cooking_events GROUP BY ALL
), households AS (
    SELECT variant_no, variant, irc, hhid, if(contains(stove, 'gas'), 'lpg', 'traditional') AS stove_type,
           CASE WHEN count(last_date - start_date) = count(*) THEN max(last_date) - min(start_date) END AS n_days,
           sum(if(variant_no = 5, merged_hours, cooking_hours)) AS n_hours
    FROM variants LEFT JOIN mission_event_totals USING (mission_id) LEFT JOIN merged USING (mission_id)
    GROUP BY ALL
)
SELECT irc, stove_type, variant_no, variant, coalesce(sum(n_days), 0)::BIGINT AS monitoring_days,
       coalesce(sum(n_hours), 0) AS cooking_hours, cooking_hours / nullif(monitoring_days, 0) AS cooking_hours_per_day
FROM households
GROUP BY irc, stove_type, variant_no, variant
