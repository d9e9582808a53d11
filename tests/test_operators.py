"""Rollups, partial merges and live views on rows built by the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from machwatch.operators.alerts import status_changes
from machwatch.operators.export import json_records
from machwatch.operators.rollup import hourly_partials, merge_partials, rollup
from machwatch.plans.rollups import labelled_readings
from machwatch.session import new_run_dir
from machwatch.sources.log import labelled, null_non_finite
from machwatch.sources.store import read_in_order, write_in_order

NAN = float("nan")
SCHEMA = "reading_id long, machine_id long, ts timestamp, temperature double, humidity double, " \
         "sound double, health string"


def _t(h, m=0, s=0):
    return dt.datetime(2024, 3, 3, h, m, s)


def _readings(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return null_non_finite(labelled(df.distinct())).where(F.col("ts").isNotNull())


def test_hourly_rollup_example(spark):
    rows = [(1, 1, _t(10), 30.0, 1.0, 1.0, "Warning"), (2, 1, _t(10, 59, 59), 34.0, 1.0, 1.0, "Bad"),
            (3, 1, _t(10, 30), 99.0, 1.0, 1.0, None), (4, 1, _t(12), 20.0, 1.0, 1.0, "Good"),
            (5, 1, _t(12, 10), NAN, 1.0, 1.0, "Good"), (6, 1, _t(13, 5), 0.0, 1.0, 1.0, ""),
            (7, 1, _t(13, 6), 10.0, 1.0, 1.0, "Good"), (8, 1, None, 50.0, 1.0, 1.0, "Critical"),
            (2, 1, _t(10, 59, 59), 34.0, 1.0, 1.0, "Bad")]  # a re-landed copy
    out = {r["bucket"].hour: r for r in rollup(_readings(spark, rows), "hourly", keys=()).collect()}
    assert sorted(out) == [10, 11, 12, 13]
    assert (out[10]["temperature_mean"], out[10]["temperature_max"], out[10]["temperature_min"]) == (32, 34, 30)
    assert round(out[10]["temperature_std"], 6) == 2.828427 and out[10]["health_mode"] == "Bad"
    assert out[10]["n_readings"] == 2
    assert out[11]["temperature_mean"] is None and out[11]["health_mode"] == "Unknown" and out[11]["n_readings"] == 0
    assert out[12]["temperature_mean"] == 20 and out[12]["temperature_std"] is None and out[12]["n_readings"] == 2
    assert out[13]["temperature_mean"] == 5 and out[13]["health_mode"] == "" and round(out[13]["temperature_std"], 6) == 7.071068


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(a)))


def test_merged_partials_equal_direct_rollup(spark, small):
    r = labelled_readings(spark, small)
    partials = hourly_partials(r)
    for tf in ("weekly", "monthly", "yearly"):
        direct = {(x["machine_id"], x["bucket"]): x for x in rollup(r, tf).collect()}
        merged = {(x["machine_id"], x["bucket"]): x for x in merge_partials(partials, tf).collect()}
        assert direct.keys() == merged.keys()
        for k, a in direct.items():
            b = merged[k]
            assert a["health_mode"] == b["health_mode"] and a["n_readings"] == b["n_readings"]
            for c in [c for c in a.asDict() if c.endswith(("_mean", "_max", "_min", "_std"))]:
                assert _close(a[c], b[c]), (tf, k, c, a[c], b[c])


def test_partial_counts_sum_to_readings(spark, small):
    r = labelled_readings(spark, small)
    p = hourly_partials(r)
    assert p.agg(F.sum("n_readings")).first()[0] == r.count()
    sums = p.select("n_readings", F.aggregate(F.map_values("label_counts"), F.lit(0).cast("long"),
                                              lambda a, b: a + b).alias("s")).collect()
    assert all(x["n_readings"] == x["s"] for x in sums)


def test_repartitioning_changes_nothing(spark, small):
    r = labelled_readings(spark, small)
    a = rollup(r, "hourly").orderBy("machine_id", "bucket").collect()
    b = rollup(r.repartition(7, "reading_id"), "hourly").orderBy("machine_id", "bucket").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x["health_mode"] == y["health_mode"] and x["n_readings"] == y["n_readings"]
        assert _close(x["temperature_mean"], y["temperature_mean"])


def test_buckets_are_contiguous_and_means_bounded(spark, small):
    out = rollup(labelled_readings(spark, small), "hourly").collect()
    by_machine = {}
    for x in out:
        by_machine.setdefault(x["machine_id"], []).append(x["bucket"])
        if x["temperature_mean"] is not None:
            assert x["temperature_min"] - 1e-9 <= x["temperature_mean"] <= x["temperature_max"] + 1e-9
    for buckets in by_machine.values():
        buckets.sort()
        assert all((b - a) == dt.timedelta(hours=1) for a, b in zip(buckets, buckets[1:]))


def _series(spark, seconds):
    return spark.createDataFrame([(i, 1, _t(10, 0, s), float(i), 1.0, 1.0, "Good") for i, s in enumerate(seconds)],
                                 SCHEMA)


def test_json_records_write_explicit_nulls(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 31), NAN, float("inf"), None, "Good", 3)],
                               "machine_id long, bucket timestamp, temperature_mean double, "
                               "temperature_max double, temperature_min double, health_mode string, n_readings long")
    for c in ["temperature_std", "humidity_mean", "humidity_max", "humidity_min", "humidity_std",
              "sound_mean", "sound_max", "sound_min", "sound_std"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    rec = json.loads(json_records(df, "monthly", ["machine_id"]).first()["record"])
    assert rec["bucket"] == "2024-03-31"
    assert rec["temperature_mean"] is None and rec["temperature_max"] is None and rec["temperature_min"] is None
    assert "sound_std" in rec and rec["n_readings"] == 3


def test_ordered_files_have_gapless_positions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v"))
    path = f"{new_run_dir(spark, 'test_order')}/t"
    # Files of at most 300 rows: a task writes several.
    write_in_order(df.repartition(5), path, "k")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "300")
    try:
        write_in_order(df, path + "2", "k")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    again = read_in_order(spark, path + "2", "seq").collect()
    out = read_in_order(spark, path, "seq").collect()
    assert sorted(out) == sorted(again)
    assert sorted(r["seq"] for r in out) == list(range(1, 5001))
    assert all(r["seq"] == r["k"] + 1 for r in out)


def test_report_table_and_failed_reads(spark):
    from machwatch.operators.export import report_table
    from machwatch.sources.log import drop_failed_reads
    df = spark.createDataFrame([(1.0, NAN, 1.0, "Good"), (2.0, 3.0, NAN, "Bad"), (None, 3.0, 1.0, "Bad")],
                               "temperature double, humidity double, sound double, health_mode string")
    assert drop_failed_reads(df).count() == 1
    assert report_table(df.withColumnRenamed("temperature", "temperature_mean")).columns[:1] == \
        ["Temperature mean, °C"]
    assert "Condition" in report_table(df).columns and "sound" in report_table(df).columns


def test_status_changes_across_hours(spark):
    """A run that spans hours, silent ones included, is one run; ties in time go by id."""
    at = ["10:00", "10:30", "11:10", "14:00", "14:00", "14:20", "16:00"]
    log = spark.createDataFrame([(1, i, f"2024-01-01 {t}:00", h) for i, (t, h) in enumerate(zip(at, "GBBBGGB"))]
                                + [(2, 9, "2024-01-01 10:00:00", "B")], "machine_id long, reading_id long, t string, health string")
    got = status_changes(log.withColumn("ts", F.to_timestamp("t"))).orderBy("reading_id").collect()
    assert [(r["reading_id"], r["health"], r["previous_health"], f"{r['previous_since']:%H:%M}", r["previous_readings"])
            for r in got] == [(1, "B", "G", "10:00", 1), (4, "G", "B", "10:30", 3), (6, "B", "G", "14:00", 2)]
