-- Constructors with the default data-source label.
SELECT constructorId, constructorRef, name, nationality, 'ergast' AS data_source FROM constructors
