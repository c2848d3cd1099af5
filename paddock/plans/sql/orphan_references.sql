-- Rows and distinct values of each id column that refer to nothing.
SELECT 'results' AS source_table, 'raceId' AS source_column, 'races' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_values
FROM results WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'result_updates' AS source_table, 'raceId' AS source_column, 'races' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_values
FROM result_updates WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS source_table, 'raceId' AS source_column, 'races' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_values
FROM qualifying WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS source_table, 'raceId' AS source_column, 'races' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_values
FROM pit_stops WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS source_table, 'raceId' AS source_column, 'races' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_values
FROM lap_times WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'results' AS source_table, 'driverId' AS source_column, 'drivers' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_values
FROM results WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'result_updates' AS source_table, 'driverId' AS source_column, 'drivers' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_values
FROM result_updates WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS source_table, 'driverId' AS source_column, 'drivers' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_values
FROM qualifying WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS source_table, 'driverId' AS source_column, 'drivers' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_values
FROM pit_stops WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS source_table, 'driverId' AS source_column, 'drivers' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_values
FROM lap_times WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'results' AS source_table, 'constructorId' AS source_column, 'constructors' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT constructorId) AS orphan_values
FROM results WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'result_updates' AS source_table, 'constructorId' AS source_column, 'constructors' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT constructorId) AS orphan_values
FROM result_updates WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS source_table, 'constructorId' AS source_column, 'constructors' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT constructorId) AS orphan_values
FROM qualifying WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'races' AS source_table, 'circuitId' AS source_column, 'circuits' AS target_table,
       count(*) AS orphan_rows, count(DISTINCT circuitId) AS orphan_values
FROM races WHERE circuitId IS NOT NULL AND circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
