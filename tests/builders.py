"""Small hand-made inputs shaped like the landed tables; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

TRIP_SCHEMA = (
    "record_id bigint, VendorID smallint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
    "RatecodeID double, store_and_fwd_flag string, PULocationID smallint, DOLocationID smallint, "
    "payment_type smallint, fare_amount decimal(12,2), extra decimal(12,2), "
    "mta_tax decimal(12,2), tip_amount decimal(12,2), tolls_amount decimal(12,2), "
    "improvement_surcharge decimal(12,2), total_amount decimal(12,2), "
    "congestion_surcharge decimal(12,2), airport_fee decimal(12,2), delivered_at timestamp")

REPORT_STRUCT = ("struct<obs_id:string, valid_time_gmt:bigint, temp:smallint, dewPt:smallint, "
                 "rh:smallint, pressure:double, wspd:smallint, precip_hrly:double, "
                 "feels_like:smallint, wx_phrase:string>")
PAYLOAD_SCHEMA = f"obs_date date, station string, fetched_at timestamp, observations array<{REPORT_STRUCT}>"


def trip(record_id: int, pickup: str, fare=10, total=12, distance=1.0, pu=1, do=2,
         passengers=1.0, delivered: str | None = None, dropoff: str | None = None) -> tuple:
    p = dt.datetime.fromisoformat(pickup)
    d = dt.datetime.fromisoformat(dropoff) if dropoff else p + dt.timedelta(minutes=10)
    arrived = (dt.datetime.fromisoformat(delivered) if delivered
               else p + dt.timedelta(hours=6)).replace(tzinfo=dt.timezone.utc)

    def money(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))

    return (record_id, 1, p, d, passengers, distance, 1.0, "N", pu, do, 1, money(fare),
            money(0), money(0.5), money(0), money(0), money(0.3), money(total), money(2.5),
            None, arrived)


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def report(valid_time_gmt: int, precip=0.0, temp=1, phrase="Fair", obs_id="x") -> tuple:
    return (obs_id, valid_time_gmt, temp, -5, 70, 1010.0, 10, precip, 0, phrase)


def payloads(spark: SparkSession, days: list[tuple]) -> DataFrame:
    """``days``: (obs_date, fetched_at, [report tuples])."""
    rows = [(dt.date.fromisoformat(d), "ST", dt.datetime.fromisoformat(f).replace(
        tzinfo=dt.timezone.utc), reps) for d, f, reps in days]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def zones(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "location_id smallint, borough string, zone string, service_zone string")
