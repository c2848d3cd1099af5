-- Each race's start timestamp, NULL when date or time cannot be read.
SELECT raceId AS race_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM races
