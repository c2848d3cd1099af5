-- Every sequence of stop parts that can be got from a plan by leaving stops out, in at least 1 % of all plans.
WITH RECURSIVE lengths AS (
    SELECT raceId, max(laps) AS length FROM results GROUP BY raceId HAVING max(laps) > 0
), stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
), plans AS (
    SELECT raceId, driverId, list(CAST(ceil(10 * lap / length) AS INTEGER) ORDER BY lap) AS plan
    FROM stops JOIN lengths USING (raceId) GROUP BY raceId, driverId
), parts(raceId, driverId, plan, pattern, upto) AS (
    SELECT raceId, driverId, plan, []::INTEGER[], 0 FROM plans
    UNION ALL
    SELECT raceId, driverId, plan, list_append(pattern, plan[next]), next
    FROM (SELECT *, unnest(range(upto + 1, len(plan) + 1)) AS next FROM parts)
)
SELECT pattern, count(*) AS plans, count(*) / (SELECT count(*) FROM plans) AS share
FROM (SELECT DISTINCT raceId, driverId, pattern FROM parts WHERE upto > 0)
GROUP BY pattern HAVING 100 * count(*) >= (SELECT count(*) FROM plans)
