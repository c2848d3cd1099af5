-- The results feed without its status column.
SELECT * EXCLUDE (statusId) FROM results
