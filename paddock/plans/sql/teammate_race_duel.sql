-- Head-to-head race record of teammates per season, by classification order.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), s AS (
    SELECT st.*, CAST(r.year AS INTEGER) AS race_year FROM stored st JOIN races r ON st.raceId = r.raceId
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead,
       count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead
FROM s a JOIN s b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
