"""Column groups shared across layers."""

COUNTY_DAY_KEY = ("event_date", "fips_code", "state", "county")
COUNTY_KEY = ("state", "fips_code", "county")

# The 18 model inputs, in feature vector order.
FEATURES = (
    "outage_observations",
    "avg_customers_out",
    "max_customers_out",
    "total_customers_out",
    "event_month",
    "event_day_of_week",
    "previous_major_outage",
    "previous_max_customers_out",
    "previous_avg_customers_out",
    "previous_total_customers_out",
    "previous_outage_observations",
    "rolling_3_day_max_customers_out",
    "rolling_3_day_avg_customers_out",
    "rolling_3_day_major_outages",
    "rolling_7_day_max_customers_out",
    "rolling_7_day_avg_customers_out",
    "rolling_7_day_major_outages",
    "days_since_previous_observation",
)
# Features aggregated from the current day's readings.
OUTAGE_MEASURES = FEATURES[:4]
LABEL = "next_day_major_outage"
RISK_COLUMNS = ("risk_probability", "high_risk_flag")

WEATHER_MEASURES = ("temp_max_c", "temp_min_c", "precip_mm", "wind_gust_ms")

# Prefix for internal columns, which are stored for a table's writer and hidden from readers.
INTERNAL_COLUMN_PREFIX = "_kept_"
