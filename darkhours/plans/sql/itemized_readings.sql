-- The readings that name their utility.
SELECT * FROM utility_readings
