-- The missions that each delivered folder lists, and whether they belong to the study.
SELECT folder, id AS mission_id, id || '.csv' AS file_name,
       coalesce(regexp_matches(campaign, 'Guatemala|India|Peru|Rwanda'), false) AS selected,
       replace(lower(campaign), 'trial-', '') AS filed_under,
       CASE WHEN filed_under = 'guatemala' AND regexp_matches(creator_username, 'india|peru|rwanda')
            THEN regexp_replace(creator_username, '.+(india|peru|rwanda).+', '\1', 'g')
            ELSE filed_under END AS irc,
       regexp_replace(lower(dot_name), 'dot[^0-9]', '', 'g') AS dot_id
FROM ingest_mission_catalog
