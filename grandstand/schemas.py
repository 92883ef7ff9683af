"""Explicit schemas for events, countries and the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_SCHEMA = StructType(
    [
        StructField("fan_id", StringType()),
        StructField("race_id", StringType()),
        StructField("event_time", StringType()),
        StructField("viewer_country", StringType()),
        StructField("device_type", StringType()),
        StructField("seconds_watched", LongType()),
        StructField("prediction_clicked", BooleanType()),
        StructField("merchandising_clicked", BooleanType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Maps each event column to its JSON key in the feeds and layers.
EVENT_JSON_KEYS = {
    "fan_id": "FanID",
    "race_id": "RaceID",
    "event_time": "Timestamp",
    "viewer_country": "ViewerLocationCountry",
    "device_type": "DeviceType",
    "seconds_watched": "EngagementMetric_secondswatched",
    "prediction_clicked": "PredictionClicked",
    "merchandising_clicked": "MerchandisingClicked",
}

# Maps each country column, in CSV order, to its JSON key in the layers. All columns are strings.
COUNTRY_KEYS = {
    "country": "Country",
    "capital": "Capital",
    "gdp": "GDP (Nominal, 2024, in billions USD)",
    "population": "Population (2024, in millions)",
    "growth_rate": "Pop. Growth Rate (2024, %)",
    "life_expectancy": "Life Expectancy (2024, years)",
    "median_age": "Median Age (2024, years)",
    "urban_share": "Urban Population (2022, %)",
    "continent": "Continent",
    "main_language": "Main Official Language",
    "currency": "Currency",
}
COUNTRY_COLUMNS = tuple(COUNTRY_KEYS)
COUNTRY_SCHEMA = StructType(
    [StructField(name, StringType()) for name in COUNTRY_COLUMNS]
)

# The country columns added to enriched events, and the JSON key they are nested under.
LOCATION_COLUMNS = ("country", "capital", "continent", "main_language", "currency")
LOCATION_KEY = "LocationData"
LOCATION_TYPE = StructType(
    [COUNTRY_SCHEMA[name] for name in LOCATION_COLUMNS]
).simpleString()

# The device type filtered out during cleaning.
EXCLUDED_DEVICE = "Other"

_DELIVERED_AT_FIELD = StructField("delivered_at", TimestampNTZType())
_LINE_FIELDS = [
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line_text", StringType()),
]

TABLE_SCHEMAS = {
    "fan_events": StructType([*EVENT_SCHEMA, _DELIVERED_AT_FIELD]),
    "fan_lines": StructType([*_LINE_FIELDS, _DELIVERED_AT_FIELD]),
    "fan_csv_lines": StructType([*_LINE_FIELDS, _DELIVERED_AT_FIELD]),
    "countries": StructType([StructField("row_no", LongType()), *COUNTRY_SCHEMA]),
    "country_lines": StructType(_LINE_FIELDS),
    "country_revisions": StructType(
        [
            StructField("revision_id", LongType()),
            StructField("valid_from", TimestampNTZType()),
            *COUNTRY_SCHEMA,
        ]
    ),
}
