-- The readings that name a county code.
SELECT * FROM outage_readings WHERE fips_code IS NOT NULL
