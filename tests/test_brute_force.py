"""Jobs without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

from cabcast.jobs import loading as loading_jobs
from cabcast.jobs import profile as profile_jobs
from cabcast.schema import STAGING_TAXI_SCHEMA
from cabcast.sources import tables

_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _field_ok(type_name: str, text: str) -> bool:
    if text == "":
        return True
    if type_name == "smallint":
        t = text.strip()
        return bool(re.fullmatch(r"[+-]?\d+", t)) and -32768 <= int(t) <= 32767
    if type_name == "double":
        return bool(re.fullmatch(_NUMBER, text.strip()))
    if type_name.startswith("decimal"):
        t = text.strip()
        if not re.fullmatch(_NUMBER, t):
            return False
        q = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return abs(q) < 10 ** 10
    if type_name == "timestamp_ntz":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
            return False
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False
    return True


def expected_bad_lines(rows) -> dict:
    bad = {}
    for r in rows:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(STAGING_TAXI_SCHEMA.fields):
            bad[r["line_id"]] = ("field_count", None)
            continue
        for f, v in zip(STAGING_TAXI_SCHEMA.fields, fields):
            if not _field_ok(f.dataType.simpleString(), v):
                bad[r["line_id"]] = ("bad_value", f.name)
                break
    return bad


def test_quarantined_lines_equal_a_python_csv_reading(spark, sf001):
    lines = tables.trip_csv_lines(spark, sf001).collect()
    got = {r["line_id"]: (r["reason"], r["column_name"])
           for r in loading_jobs.quarantine_csv_lines(spark, sf001).collect()}
    assert got == expected_bad_lines(lines)
    assert got


def test_inferred_types_take_names_from_the_header(spark, sf001):
    df = loading_jobs.infer_trip_csv_types(spark, sf001)
    names = [f.name for f in df.schema.fields]
    assert names[-1] == "file_key"
    assert "tpep_pickup_datetime" in names and "fare_amount" in names
    assert df.schema["trip_distance"].dataType.typeName() == "double"
    assert df.count() > 0


def test_exploration_report_sections(spark, sf001):
    rows = profile_jobs.explore_trip_data(spark, sf001).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"non_null", "describe_all", "describe_suspect", "missing_passengers",
                        "suspect_amounts", "zone_lookup", "weather_fields_without_nulls"}
    share = [r["value"] for r in rows if r["section"] == "suspect_amounts"][0]
    assert 0 <= share < 0.01
