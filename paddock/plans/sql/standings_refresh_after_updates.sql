-- Season standings after the later results delivery, with each driver's standing before it.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM results)
    WHERE rn = 1
), later AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM result_updates)
    WHERE rn = 1
), merged AS (
    SELECT * FROM first f
    WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.resultId = f.resultId AND l.raceId = f.raceId)
    UNION ALL SELECT * FROM later
), corrected AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM merged)
    WHERE rn = 1
), known AS (
    SELECT 'old' AS side, * FROM first UNION ALL SELECT 'new', * FROM corrected
), totals AS (
    SELECT s.side, r.year, s.driverId, sum(s.points) AS points, count(*) FILTER (WHERE s.position = 1) AS wins,
           count(*) AS entries
    FROM known s JOIN races r ON s.raceId = r.raceId WHERE s.driverId IS NOT NULL GROUP BY s.side, r.year, s.driverId
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY side, year ORDER BY points DESC) AS INTEGER) AS standing FROM totals
)
SELECT CAST(n.year AS INTEGER) AS race_year, n.driverId AS driver_id, n.points, n.wins, n.entries, n.standing,
       o.standing AS previous_standing
FROM ranked n LEFT JOIN ranked o ON o.side = 'old' AND o.year = n.year AND o.driverId = n.driverId
WHERE n.side = 'new'
