-- Each driver's full name; NULL when a part is NULL.
SELECT driverId AS driver_id, forename || ' ' || surname AS name FROM drivers
