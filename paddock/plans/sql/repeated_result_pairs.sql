-- Race and driver pairs carried under more than one result id.
SELECT raceId AS race_id, driverId AS driver_id, list_sort(list(DISTINCT resultId)) AS result_ids,
       min(resultId) AS kept_result_id
FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND resultId IS NOT NULL
GROUP BY raceId, driverId HAVING count(DISTINCT resultId) >= 2
