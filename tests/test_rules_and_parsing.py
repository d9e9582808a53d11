"""Edge cases of the column rules: labels, bands, calendar labels, time and
number parsing, request parsing and frame decoding."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket, normalize_timeframe
from machwatch.functions.numeric import leading_number
from machwatch.operators.export import percent_encode, upload_query
from machwatch.sources.frames import decode_frames, reject_frames
from machwatch.sources.sheets import clean_header

NAN = float("nan")
INF = float("inf")

RULE_CASES = [
    (40, 60, 20, "Good", ("ok", "ok", "ok")),
    (40.1, 60, 20, "Bad", ("warn", "ok", "ok")),
    (40, 61, 20, "Bad", ("ok", "warn", "ok")),
    (40, 60, 31, "Bad", ("ok", "ok", "critical")),
    (41, 61, 20, "Warning", ("warn", "warn", "ok")),
    (41, 60, 21, "Warning", ("warn", "ok", "warn")),
    (40, 61, 21, "Warning", ("ok", "warn", "warn")),
    (60, 90, 30, "Critical", ("warn", "warn", "warn")),
    (60.1, 90.1, 31, "Critical", ("critical", "critical", "critical")),
    (NAN, 61, 0, "Bad", ("ok", "warn", "ok")),
    (None, None, None, "Good", ("ok", "ok", "ok")),
    (INF, 0, 0, "Bad", ("critical", "ok", "ok")),
    (40.05, 60.04, 20, "Warning", ("warn", "ok", "ok")),
]


def test_calendar_labels(spark):
    rows = [("2024-02-29 23:59:59", "2024-03-03", "2024-02-29", "2024-12-31"),
            ("2024-03-03 23:59:59", "2024-03-03", "2024-03-31", "2024-12-31"),
            ("2024-03-04 00:00:00", "2024-03-10", "2024-03-31", "2024-12-31"),
            ("2024-12-30 00:00:00", "2025-01-05", "2024-12-31", "2024-12-31"),
            ("2025-01-01 00:00:00", "2025-01-05", "2025-01-31", "2025-12-31")]
    df = spark.createDataFrame(rows, "t string, w string, m string, y string") \
              .withColumn("ts", F.to_timestamp("t"))
    for r in df.select(*[F.date_format(bucket("ts", tf), "yyyy-MM-dd").alias(tf)
                         for tf in ("weekly", "monthly", "yearly")], "w", "m", "y").collect():
        assert (r["weekly"], r["monthly"], r["yearly"]) == (r["w"], r["m"], r["y"])


def test_timeframe_names():
    assert normalize_timeframe("HOURLY") == "hourly"
    assert normalize_timeframe("Monthly") == "monthly"
    for name in ("daily", "me", "h", "week", ""):
        with pytest.raises(ValueError):
            normalize_timeframe(name)


def test_leading_number(spark):
    rows = [("31.5C", 31.5), (" 7 ", 7.0), ("abc", None), ("NaN", None), ("", None), (None, None),
            ("-26.5", -26.5), ("12.9", 12.9), ("1e3", 1.0)]
    df = spark.createDataFrame(rows, "t string, want double")
    for r in df.select(leading_number("t").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_upload_query_round_trip(spark):
    df = spark.createDataFrame([(31.25, 60.0, 12.0, "Bad One~*")], "t double, h double, s double, l string")
    q = df.select(upload_query(F.col("t"), F.col("h"), F.col("s").cast("long").cast("string"),
                               F.col("l")).alias("q")).first()["q"]
    assert q == "temperature=31.25&humidity=60.00&sound=12&machineHealth=Bad%20One~%2A"
    assert df.select(percent_encode(F.lit("é")).alias("e")).first()["e"] == "%C3%A9"


def test_frame_decoding(spark):
    payloads = [bytes.fromhex("0000d4c1000072427d050000"), bytes(12), bytes(11), bytes(13), None,
                bytes.fromhex("0000c07f0000c842ffffffff"), bytes.fromhex("0000807f01000000ffffffff")]
    df = spark.createDataFrame([(i, 7, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)],
                               "frame_id long, machine_id long, received_at timestamp, payload binary")
    good = {r["frame_id"]: r for r in decode_frames(df).collect()}
    assert (good[0]["temperature"], good[0]["humidity"], good[0]["sound"]) == (-26.5, 60.5, 1405)
    assert (good[1]["temperature"], good[1]["humidity"], good[1]["sound"]) == (0.0, 0.0, 0)
    assert math.isinf(good[6]["temperature"]) and good[6]["humidity"] == 2.0 ** -149 and good[6]["sound"] == -1
    bad = {r["frame_id"]: r["reason"] for r in reject_frames(df).collect()}
    assert bad == {2: "length", 3: "length", 4: "null", 5: "failed_read"}


def test_clean_header():
    assert clean_header("  Temperature(Â°C) ") == "Temperature(°C)"
