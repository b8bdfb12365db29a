SELECT irc, stove_type, count(*) AS monitored_households, count(h.cooking_hours) AS with_events,
       count(*) FILTER (h.cooking_events > 0) AS with_cooking,
       coalesce(sum(h.monitoring_days), 0)::BIGINT AS monitoring_days,
       sum(h.cooking_events)::BIGINT AS cooking_events,
       sum(h.cooking_hours) AS cooking_hours,
       sum(h.cooking_hours) / nullif(sum(h.monitoring_days), 0) AS cooking_hours_per_day
FROM household_usage AS h
GROUP BY ALL
