-- The results feed read back from CSV with its declared schema.
SELECT * FROM results
