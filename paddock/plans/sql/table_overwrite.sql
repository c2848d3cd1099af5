-- The constructors table after two overwrites: only the second run's rows.
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'ergast' AS data_source
FROM constructors
