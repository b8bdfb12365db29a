SELECT irc, downloads > 0 AS has_downloads, mission_id IS NULL AS mission_missing, count(*) AS n
FROM reconcile_strict
GROUP BY ALL
