-- Races whose start date and time cannot be read, with the reason.
SELECT raceId AS race_id, date, time,
       CASE WHEN date IS NULL OR time IS NULL OR date = chr(92) || 'N' OR time = chr(92) || 'N'
            THEN 'missing' ELSE 'malformed' END AS reason
FROM races
WHERE NOT coalesce(regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
                   AND try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
