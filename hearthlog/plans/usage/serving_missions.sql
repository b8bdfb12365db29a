-- The missions that watched each household's gas or traditional stoves.
SELECT DISTINCT irc, hhid, if(contains(stove, 'gas'), 'lpg', 'traditional') AS stove_type, mission_id, start_date
FROM reconcile_canonical
WHERE status = 'matched' AND dot_id IS NOT NULL
