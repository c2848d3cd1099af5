-- Corrections of the later delivery next to the stored values.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
), upd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM result_updates)
    WHERE rn = 1
)
SELECT s.resultId AS result_id, s.raceId AS race_id, s.position AS old_position, u.position AS new_position,
       s.positionText AS old_position_text, u.positionText AS new_position_text,
       s.points AS old_points, u.points AS new_points,
       (s.position IS DISTINCT FROM u.position OR s.positionText IS DISTINCT FROM u.positionText
        OR s.points IS DISTINCT FROM u.points) AS changed
FROM stored s JOIN upd u ON s.resultId = u.resultId AND s.raceId = u.raceId
