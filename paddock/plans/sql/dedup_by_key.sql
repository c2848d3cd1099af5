-- One raw results row per race and driver (NULL as a value): the lowest result id.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
)
SELECT * FROM stored
