SELECT irc, stove_type, hhid, (row_number() OVER (stratum ORDER BY sha256(hhid)))::INT AS draw_no,
       count(*) OVER stratum AS stratum_panels, stratum_panels / least(stratum_panels, 20) AS weight
FROM panel_index
WINDOW stratum AS (PARTITION BY irc, stove_type)
QUALIFY draw_no <= 20
