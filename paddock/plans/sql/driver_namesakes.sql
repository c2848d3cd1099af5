-- Driver ids sharing a full name once case and stray white space are ignored.
WITH k AS (
    SELECT lower(regexp_replace(regexp_replace(forename || ' ' || surname, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                '[\s\p{Z}]+', ' ', 'g')) AS name_key, driverId
    FROM drivers WHERE forename IS NOT NULL AND surname IS NOT NULL
)
SELECT name_key, list_sort(list(DISTINCT driverId)) AS driver_ids, count(DISTINCT driverId) AS drivers
FROM k GROUP BY name_key HAVING count(DISTINCT driverId) >= 2
