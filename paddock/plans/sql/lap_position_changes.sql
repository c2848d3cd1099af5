-- Places gained and lost between consecutive recorded laps.
WITH laps AS (SELECT DISTINCT * FROM lap_times), paired AS (
    SELECT a.raceId, a.driverId, b.position AS prev_pos, a.position,
           b.lap IS NOT NULL AND a.position IS NOT NULL AND b.position IS NOT NULL AS is_pair
    FROM laps a LEFT JOIN laps b
      ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
)
SELECT raceId AS race_id, driverId AS driver_id,
       count(*) FILTER (WHERE is_pair) AS pairs,
       CAST(coalesce(sum(greatest(prev_pos - position, 0)) FILTER (WHERE is_pair), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(position - prev_pos, 0)) FILTER (WHERE is_pair), 0) AS BIGINT) AS places_lost
FROM paired GROUP BY raceId, driverId
