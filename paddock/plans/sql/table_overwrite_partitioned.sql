-- The races table after a whole overwrite by the races since 2000.
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       'ergast' AS data_source
FROM races
WHERE year >= 2000
