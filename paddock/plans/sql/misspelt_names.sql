-- All pairs of different names of one kind at a Damerau-Levenshtein distance of 1.
WITH raw_names AS (
    SELECT 'driver' AS kind, forename || ' ' || surname AS name, driverId AS id FROM drivers
    UNION ALL
    SELECT 'team', name, constructorId FROM constructors
), names AS (
    SELECT kind, lower(regexp_replace(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS name,
           list(DISTINCT id ORDER BY id) AS ids
    FROM raw_names WHERE name IS NOT NULL GROUP BY ALL
)
SELECT a.kind, a.name AS name_a, b.name AS name_b, a.ids AS ids_a, b.ids AS ids_b
FROM names a JOIN names b ON a.kind = b.kind AND a.name < b.name
WHERE abs(length(a.name) - length(b.name)) < 2 AND damerau_levenshtein(a.name, b.name) = 1
