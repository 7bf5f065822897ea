-- The death facts table as delivered.
SELECT * FROM death_facts
