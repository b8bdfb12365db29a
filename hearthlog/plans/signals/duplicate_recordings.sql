WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY mission_id) AS size FROM distinct_readings
)
SELECT a.mission_id AS mission_a, b.mission_id AS mission_b, count(*) AS shared_readings,
       a.size AS readings_a, b.size AS readings_b, count(*) / least(a.size, b.size) AS containment
FROM sized AS a JOIN sized AS b USING (ts, temp_c)
WHERE a.mission_id < b.mission_id
GROUP BY a.mission_id, b.mission_id, a.size, b.size
HAVING shared_readings >= 20 AND containment >= 0.5
