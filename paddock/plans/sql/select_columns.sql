-- Circuits projected and aliased to their stored names.
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longtitude, alt AS altitude
FROM circuits
