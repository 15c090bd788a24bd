-- The readings without the last delivery.
SELECT * FROM outage_readings WHERE received_at < (SELECT max(received_at) FROM outage_readings)
