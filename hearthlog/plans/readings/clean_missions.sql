WITH filed AS (
    SELECT *, replace(lower(campaign), 'trial-', '') AS site
    FROM missions
    WHERE regexp_matches(campaign, 'Guatemala|India|Peru|Rwanda')
)
SELECT id AS mission_id,
       CASE WHEN site = 'guatemala' AND regexp_matches(creator_username, 'india|peru|rwanda')
            THEN regexp_replace(creator_username, '.+(india|peru|rwanda).+', '\1', 'g')
            ELSE site END AS irc,
       regexp_replace(lower(dot_name), 'dot[^0-9]', '', 'g') AS dot_id,
       mission_name,
       creator_username
FROM filed
