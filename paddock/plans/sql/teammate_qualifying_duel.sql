-- Head-to-head qualifying record of teammates per season.
WITH q AS (
    SELECT DISTINCT q.*, CAST(r.year AS INTEGER) AS race_year FROM qualifying q
    JOIN races r ON q.raceId = r.raceId WHERE q.position IS NOT NULL
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(DISTINCT a.raceId) AS races,
       count(DISTINCT CASE WHEN a.position < b.position THEN a.raceId END) AS a_ahead,
       count(DISTINCT CASE WHEN b.position < a.position THEN a.raceId END) AS b_ahead
FROM q a JOIN q b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
