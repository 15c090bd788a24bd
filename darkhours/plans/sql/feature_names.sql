-- One row per feature, even if there are no county-days.
-- uses: county_histories
SELECT feature
FROM (
    UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (purpose, event_date, fips_code, state, county, major_outage,
                                        next_day_major_outage, label_date)))
        FROM county_histories
    )
    ON COLUMNS(*)
    INTO NAME feature VALUE known_values
)
