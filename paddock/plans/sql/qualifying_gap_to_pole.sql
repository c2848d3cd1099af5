-- Best qualifying time as a percentage gap to the race's fastest.
WITH q AS (SELECT DISTINCT * FROM qualifying), t AS (
    SELECT qualifyId, raceId, driverId,
           least(
             CASE WHEN regexp_full_match(q1, '(\d+):(\d{2})\.(\d{3})')
                  THEN CAST(regexp_extract(q1, '^(\d+):', 1) AS INTEGER) * 60000
                       + CAST(regexp_extract(q1, ':(\d{2})\.', 1) AS INTEGER) * 1000
                       + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS INTEGER) END,
             CASE WHEN regexp_full_match(q2, '(\d+):(\d{2})\.(\d{3})')
                  THEN CAST(regexp_extract(q2, '^(\d+):', 1) AS INTEGER) * 60000
                       + CAST(regexp_extract(q2, ':(\d{2})\.', 1) AS INTEGER) * 1000
                       + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS INTEGER) END,
             CASE WHEN regexp_full_match(q3, '(\d+):(\d{2})\.(\d{3})')
                  THEN CAST(regexp_extract(q3, '^(\d+):', 1) AS INTEGER) * 60000
                       + CAST(regexp_extract(q3, ':(\d{2})\.', 1) AS INTEGER) * 1000
                       + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS INTEGER) END) AS best_ms
    FROM q
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, CAST(best_ms AS INTEGER) AS best_ms,
       100.0 * (best_ms - min(best_ms) OVER (PARTITION BY raceId)) / min(best_ms) OVER (PARTITION BY raceId) AS gap_pct
FROM t WHERE best_ms IS NOT NULL
