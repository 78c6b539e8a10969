"""Column lists and typed schemas of the staging and star-schema tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 19 staging columns of a trip record, in the order the CSV files carry them.
STAGING_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

MONEY = DecimalType(12, 2)

STAGING_TAXI_SCHEMA = StructType([
    StructField("VendorID", ShortType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", DoubleType()),
    StructField("trip_distance", DoubleType()),
    StructField("RatecodeID", DoubleType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("PULocationID", ShortType()),
    StructField("DOLocationID", ShortType()),
    StructField("payment_type", ShortType()),
    StructField("fare_amount", MONEY),
    StructField("extra", MONEY),
    StructField("mta_tax", MONEY),
    StructField("tip_amount", MONEY),
    StructField("tolls_amount", MONEY),
    StructField("improvement_surcharge", MONEY),
    StructField("total_amount", MONEY),
    StructField("congestion_surcharge", MONEY),
    StructField("airport_fee", MONEY),
])

# The 16 numeric staging columns: all but the two timestamps and the flag.
TRIP_NUMERIC_COLUMNS = [
    c for c in STAGING_TRIP_COLUMNS
    if c not in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag")
]

# The nine weather fields kept from each report, in staging order.
STAGING_WEATHER_FIELDS = [
    "valid_time_gmt", "temp", "dewPt", "rh", "pressure", "wspd", "precip_hrly",
    "feels_like", "wx_phrase",
]

STAGING_WEATHER_SCHEMA = StructType([
    StructField("valid_time_gmt", LongType()),
    StructField("temp", ShortType()),
    StructField("dewPt", ShortType()),
    StructField("rh", ShortType()),
    StructField("pressure", DoubleType()),
    StructField("wspd", ShortType()),
    StructField("precip_hrly", DoubleType()),
    StructField("feels_like", ShortType()),
    StructField("wx_phrase", StringType()),
])

WEATHER_NUMERIC_FIELDS = STAGING_WEATHER_FIELDS[:-1]

# Staging field -> weather fact column.
WEATHER_FACT_NAMES = {
    "temp": "temperature",
    "dewPt": "dewpoint_temperature",
    "rh": "relative_humidity",
    "pressure": "pressure",
    "wspd": "windspeed",
    "precip_hrly": "precipitation",
    "feels_like": "feels_like",
    "wx_phrase": "classification",
}

WEATHER_FACT_COLUMNS = ["time_column", *WEATHER_FACT_NAMES.values()]

# Weather columns after the time, in the order that breaks ties between reports.
WEATHER_TIE_ORDER = list(WEATHER_FACT_NAMES.values())

TRIP_FACT_COLUMNS = [
    "ride_id", "record_id", "pickup_timestamp", "dropoff_timestamp", "passenger_count",
    "trip_distance", "pickup_location_id", "drop_off_location_id", "fare_amount",
    "paid_amount",
]

ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]

NEW_YORK = "America/New_York"
