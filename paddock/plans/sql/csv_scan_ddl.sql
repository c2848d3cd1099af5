-- The constructors feed read back from CSV with a DDL schema.
SELECT * FROM constructors
