SELECT irc, min(start_date) AS first_install_date, count(*) AS n_deployments,
       count(*) FILTER (downloads > 0) AS with_downloads,
       (SELECT count(*) FROM study_missions WHERE irc = deployment.irc) AS n_missions
FROM build_deployments AS deployment
GROUP BY irc
