-- One row per purpose, complete county-day and feature.
-- uses: county_histories
UNPIVOT (
    SELECT purpose, event_date, fips_code, state, county,
           COLUMNS(* EXCLUDE (purpose, event_date, fips_code, state, county, major_outage,
                              next_day_major_outage, label_date))::DOUBLE
    FROM county_histories
    WHERE max_customers_out IS NOT NULL
)
ON COLUMNS(* EXCLUDE (purpose, event_date, fips_code, state, county))
INTO NAME feature VALUE amount
