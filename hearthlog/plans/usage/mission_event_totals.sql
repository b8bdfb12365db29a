SELECT mission_id, count(*) AS cooking_events,
       CASE WHEN count(stop_time - start_time) = count(*)
            THEN sum(epoch_us(stop_time) - epoch_us(start_time)) / 3.6e9 END AS cooking_hours
FROM tagged_cooking
GROUP BY ALL
