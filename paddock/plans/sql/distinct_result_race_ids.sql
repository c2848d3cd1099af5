-- Distinct race ids of the results feed, NULL included.
SELECT DISTINCT raceId AS race_id FROM results
