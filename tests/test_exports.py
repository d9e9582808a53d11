"""Jobs whose output is text (JSON, CSV) or maps, compared by parsing."""

import csv
import io
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from machwatch.plans import reports, rollups
from machwatch.schema import STAT_COLUMNS
from machwatch.session import new_run_dir
from tests.compare import duck


def test_export_rollup_csv_parses_back(spark, small):
    lines = {r["line_no"]: r["line"] for r in reports.export_rollup_csv(spark, small).collect()}
    want = {r["bucket"].strftime("%Y-%m-%d %H:%M:%S"): r for r in rollups.rollup_hourly(spark, small).collect()}
    assert lines[0].startswith("Timestamp,Temperature(°C)_mean,") and lines[0].endswith("MachineHealth_<lambda>")
    assert sorted(lines) == list(range(len(want) + 1))
    stamps = []
    for n in range(1, len(lines)):
        fields = next(csv.reader(io.StringIO(lines[n])))
        stamps.append(fields[0])
        row = want[fields[0]]
        for text, col in zip(fields[1:13], [c for c in row.asDict() if c.endswith(("_mean", "_max", "_min", "_std"))]):
            assert (text == "" and row[col] is None) or float(text) == row[col]
        assert fields[13] == row["health_mode"]
    assert stamps == sorted(stamps)


def test_serve_rollup_json(spark, small):
    out = reports.serve_rollup_json(spark, small, "MONTHLY")
    want = {(r["machine_id"], r["bucket"].strftime("%Y-%m-%d")): r for r in rollups.rollup_monthly(spark, small).collect()}
    got = out.collect()
    assert len(got) == len(want)
    for r in got:
        rec = json.loads(r["record"])
        w = want[(r["machine_id"], r["label"])]
        assert rec["bucket"] == r["label"] and rec["n_readings"] == w["n_readings"]
        assert rec["temperature_std"] == w["temperature_std"] or (
            rec["temperature_std"] is None and w["temperature_std"] is None)


def test_hourly_partials_against_readings(spark, small):
    p = rollups.hourly_partials(spark, small)
    want = duck(small, """
      SELECT machine_id, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS n,
             count(CASE WHEN isfinite(temperature) THEN temperature END) AS tn,
             avg(CASE WHEN isfinite(temperature) THEN temperature END) AS tm,
             var_pop(CASE WHEN isfinite(temperature) THEN temperature END)
               * count(CASE WHEN isfinite(temperature) THEN temperature END) AS t2
      FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_log) WHERE health IS NOT NULL GROUP BY ALL""")
    want = {(r.machine_id, r.hour.to_pydatetime()): r for r in want.itertuples()}
    got = p.collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["machine_id"], r["hour"].replace(tzinfo=None))]
        assert r["n_readings"] == w.n and r["temperature_n"] == w.tn
        assert sum(r["label_counts"].values()) == r["n_readings"]
        if w.tn:
            assert math.isclose(r["temperature_mean"], w.tm, rel_tol=1e-9)
            assert math.isclose(r["temperature_m2"], w.t2, rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert r["temperature_mean"] is None and r["temperature_m2"] is None


def test_rollup_csv_files_are_replaced_and_read_back(spark):
    """Labels with quotes, commas, spaces and line breaks survive (made up for the
    test); a second run replaces the file and keeps the one before."""
    folder = new_run_dir(spark, "test_csv").removeprefix("file:")
    with pytest.raises(FileNotFoundError):
        reports.read_rollup_csv(spark, folder, "hourly")
    labels = [' Bad, "very"', "two\nlines", "carriage\rreturn", "", "Unknown", "back\\slash"]
    rows = spark.createDataFrame(list(enumerate(labels)), "n int, health_mode string").selectExpr(
        "timestamp'2024-05-01 00:00:00' + make_interval(0, 0, 0, 0, n) AS bucket", *[f"if(n = 1, NULL, n / 3D) AS {c}" for c in STAT_COLUMNS], "health_mode")
    for table in (rows.where("health_mode = 'Unknown'"), rows):
        reports.write_rollup_csv(table, "hourly", folder)
    got = sorted(reports.read_rollup_csv(spark, folder, "HOURLY").collect())
    want = sorted(rows.withColumn("health_mode", F.nullif("health_mode", F.lit(""))).collect())
    assert got == want
    assert sum(n.startswith("hourly.csv.replaced-") for n in os.listdir(folder)) == 1
    reports.write_rollup_csv(rows.limit(0), "weekly", folder)
    assert reports.read_rollup_csv(spark, folder, "weekly").count() == 0
