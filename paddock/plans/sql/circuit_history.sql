-- Races held, first and last season and distinct winners per circuit.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), held AS (
    SELECT circuitId, count(*) AS races_held, CAST(min(year) AS INTEGER) AS first_year,
           CAST(max(year) AS INTEGER) AS last_year
    FROM races GROUP BY circuitId
), won AS (
    SELECT r.circuitId, count(DISTINCT s.driverId) AS distinct_winners
    FROM stored s JOIN races r ON s.raceId = r.raceId WHERE s.position = 1 GROUP BY r.circuitId
)
SELECT h.circuitId AS circuit_id, c.name AS circuit_name, h.races_held, h.first_year, h.last_year,
       coalesce(w.distinct_winners, 0) AS distinct_winners
FROM held h LEFT JOIN won w ON h.circuitId = w.circuitId LEFT JOIN circuits c ON h.circuitId = c.circuitId
