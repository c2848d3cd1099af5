-- The race calendar in date order.
SELECT r.raceId AS race_id, CAST(r.year AS INTEGER) AS race_year, r.round, r.date AS race_date,
       r.name AS race_name, c.name AS circuit_name, c.country
FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId
ORDER BY race_date, race_id
