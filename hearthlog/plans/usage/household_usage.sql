SELECT irc, hhid, if(contains(stove, 'gas'), 'lpg', 'traditional') AS stove_type,
       CASE WHEN count(start_date) = count(*) THEN min(start_date) END AS monitoring_start,
       CASE WHEN count(last_date) = count(*) THEN max(last_date) END AS monitoring_end,
       monitoring_end - monitoring_start AS monitoring_days,
       coalesce(sum(totals.cooking_events), 0)::BIGINT AS cooking_events,
       coalesce(sum(totals.cooking_hours), 0) AS cooking_hours
FROM reconcile_strict LEFT JOIN mission_event_totals AS totals USING (mission_id)
GROUP BY irc, hhid, stove_type
