WITH metrics (metric_no, metric) AS (
    VALUES (1, 'Monitored households (n)'), (2, 'Households with events (n)'),
           (3, 'Monitoring days (n)'), (4, 'Cooking per day (hours/day)')
), cells AS (
    SELECT irc || '_' || stove_type AS heading, unnest([1, 2, 3, 4]) AS metric_no,
           unnest([monitored_households, with_events, monitoring_days, round_even(cooking_hours_per_day, 1)]) AS cell
    FROM site_usage
)
SELECT metric_no, metric,
       max(cell) FILTER (heading = 'guatemala_lpg') AS guatemala_lpg,
       max(cell) FILTER (heading = 'guatemala_traditional') AS guatemala_traditional,
       max(cell) FILTER (heading = 'india_lpg') AS india_lpg,
       max(cell) FILTER (heading = 'india_traditional') AS india_traditional,
       max(cell) FILTER (heading = 'peru_lpg') AS peru_lpg,
       max(cell) FILTER (heading = 'peru_traditional') AS peru_traditional,
       max(cell) FILTER (heading = 'rwanda_lpg') AS rwanda_lpg,
       max(cell) FILTER (heading = 'rwanda_traditional') AS rwanda_traditional
FROM metrics LEFT JOIN cells USING (metric_no)
GROUP BY ALL
