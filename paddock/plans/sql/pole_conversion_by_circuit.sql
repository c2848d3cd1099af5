-- Starts from the first grid slot and wins from them, per circuit.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), p AS (
    SELECT r.circuitId AS circuit_id, count(*) AS poles, count(*) FILTER (WHERE s.position = 1) AS pole_wins
    FROM stored s JOIN races r ON s.raceId = r.raceId WHERE s.grid = 1 GROUP BY r.circuitId
)
SELECT p.circuit_id, c.name AS circuit_name, p.poles, p.pole_wins,
       CAST(p.pole_wins AS DOUBLE) / p.poles AS conversion_rate
FROM p LEFT JOIN circuits c ON p.circuit_id = c.circuitId
