-- Season totals of the team names ranked ten or better on the team leaderboard.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
), scored AS (
    SELECT CAST(ra.year AS INTEGER) AS race_year, c.name AS team_name,
           11 - s.position AS calculated_points
    FROM stored s
    JOIN drivers d ON s.driverId = d.driverId
    JOIN constructors c ON s.constructorId = c.constructorId
    JOIN races ra ON s.raceId = ra.raceId
    WHERE s.position <= 10
), board AS (
    SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS team_rank
    FROM scored GROUP BY team_name HAVING count(*) >= 50
)
SELECT race_year, team_name,
       count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored
WHERE team_name IN (SELECT team_name FROM board WHERE team_rank <= 10)
GROUP BY race_year, team_name
ORDER BY race_year, avg_points DESC
