-- The driver-name leaderboard of every ten calendar years that end in a season with scored rows.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
), scored AS (
    SELECT ra.year AS race_year, d.forename || ' ' || d.surname AS driver_name, 11 - s.position AS calculated_points
    FROM stored s
    JOIN drivers d ON s.driverId = d.driverId
    JOIN constructors c ON s.constructorId = c.constructorId
    JOIN races ra ON s.raceId = ra.raceId
    WHERE s.position <= 10
), ends AS (
    SELECT DISTINCT race_year AS window_end FROM scored
)
SELECT window_end - 9 AS window_start, window_end, driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points,
       CAST(rank() OVER (PARTITION BY window_end ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM ends JOIN scored ON race_year BETWEEN window_end - 9 AND window_end
GROUP BY window_end, driver_name
HAVING count(*) >= 50
