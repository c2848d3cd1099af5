-- Season totals of the driver names ranked ten or better on the leaderboard.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
), scored AS (
    SELECT CAST(ra.year AS INTEGER) AS race_year, d.forename || ' ' || d.surname AS driver_name,
           11 - s.position AS calculated_points
    FROM stored s
    JOIN drivers d ON s.driverId = d.driverId
    JOIN constructors c ON s.constructorId = c.constructorId
    JOIN races ra ON s.raceId = ra.raceId
    WHERE s.position <= 10
), board AS (
    SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS driver_rank
    FROM scored GROUP BY driver_name HAVING count(*) >= 50
)
SELECT race_year, driver_name,
       count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored
WHERE driver_name IN (SELECT driver_name FROM board WHERE driver_rank <= 10)
GROUP BY race_year, driver_name
ORDER BY race_year, avg_points DESC
