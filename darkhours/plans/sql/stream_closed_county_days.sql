-- A day closes once an event has been seen that is 24 hours past its end.
-- uses: clean_readings, delivery_marks of coded_readings
SELECT event_date, fips_code, state, county,
       count(*) AS outage_observations, avg(customers_out) AS avg_customers_out,
       max(customers_out) AS max_customers_out, sum(customers_out)::BIGINT AS total_customers_out,
       (max_customers_out >= 5000)::INT AS major_outage
FROM clean_readings JOIN delivery_marks_of_coded_readings USING (received_at)
WHERE fips_code IS NOT NULL
  AND coalesce(event_date + 2 > previous_latest_event, true)
  AND event_date + 2
      <= (SELECT max(event_timestamp) FROM clean_readings WHERE fips_code IS NOT NULL)
GROUP BY event_date, fips_code, state, county
