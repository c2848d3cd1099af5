-- Longest run of consecutive entries won, per winning driver.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), e AS (
    SELECT s.driverId, s.raceId, s.position,
           row_number() OVER (PARTITION BY s.driverId ORDER BY r.date, s.raceId) AS entry_no
    FROM stored s JOIN races r ON s.raceId = r.raceId
), w AS (
    SELECT *, entry_no - row_number() OVER (PARTITION BY driverId ORDER BY entry_no) AS island
    FROM e WHERE position = 1
), runs AS (
    SELECT driverId, island, count(*) AS len, arg_min(raceId, entry_no) AS start_race_id,
           arg_max(raceId, entry_no) AS end_race_id, min(entry_no) AS first_entry
    FROM w GROUP BY driverId, island
)
SELECT driverId AS driver_id, len AS longest_streak, start_race_id, end_race_id FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY len DESC, first_entry) AS pick FROM runs)
WHERE pick = 1
