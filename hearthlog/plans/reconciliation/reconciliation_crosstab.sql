SELECT status, status_rank,
       count(*) FILTER (irc = 'guatemala') AS guatemala,
       count(*) FILTER (irc = 'india') AS india,
       count(*) FILTER (irc = 'peru') AS peru,
       count(*) FILTER (irc = 'rwanda') AS rwanda,
       count(*) FILTER (irc IS NULL) AS no_site
FROM reconcile_canonical
GROUP BY ALL
