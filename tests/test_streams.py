"""Streams equal their batch result across several micro-batches and a
stop and restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from machwatch.operators.rollup import hourly_partials, rollup, rollup_all
from machwatch.plans.rollups import FLEET_HOURLY_ROLLUP_SQL, ROLLUP_ALL_SQL, ROLLUP_MONTHLY_SQL, labelled_readings
from machwatch.session import new_run_dir
from machwatch.sources.store import Publisher, published_paths, read_published


def _split_log(spark, small, folder, parts=4):
    """The log written as ``parts`` files in landing order, so the stream
    sees several micro-batches (late rows land in later files)."""
    log = spark.read.parquet(f"{small}/sensor_log.parquet")
    tagged = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("logged_at", "reading_id")))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part-{i}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(folder, paths, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(f"{folder}/{os.path.basename(p)}.parquet"):
                os.link(f"{p}/{name}", f"{folder}/{os.path.basename(p)}.parquet")


def test_published_dates_stay_or_give_way(spark):
    """Only replaced dates change; a version without rows still has columns."""
    root = new_run_dir(spark, "dates")
    tables, part = Publisher(spark, root), F.date_format("bucket", "yyyy-MM-dd")

    def row(date: int, value: int):
        return spark.range(1).selectExpr(f"timestamp'2024-03-0{date} 10:00:00' AS bucket", f"{value} AS v")

    tables.publish(row(1, 1).limit(0), "t", part, ["2024-03-01"])
    assert read_published(spark, root, "t").columns == ["bucket", "v"] and read_published(spark, root, "t").count() == 0
    for date, value in ((1, 1), (2, 2), (1, 3)):
        tables.publish(row(date, value), "t", part, [f"2024-03-0{date}"])
    assert sorted(r["v"] for r in read_published(spark, root, "t").collect()) == [2, 3]


def test_batches_are_folded_as_they_add_up(spark):
    """Forty batches, each landed twice, leave few folders. At every moment a reader sees
    each key once with its best value, and a late better value still wins."""
    root = new_run_dir(spark, "test_folds").removeprefix("file:")

    def best(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    tables = Publisher(spark, root)
    for i in range(40):
        if i == 20:
            tables = Publisher(spark, root)  # the stream was stopped and started again
        batch = spark.range(1).selectExpr(f"{i % 3} AS k", f"{100 - i if i < 39 else 500} AS v")
        for _ in range(2):
            tables.add(batch, "t", best, fan=4)
        if i in (5, 39):
            want = {0: 500 if i == 39 else 100, 1: 99, 2: 98}
            assert {r["k"]: r["v"] for r in best(read_published(spark, root, "t")).collect()} == want
    assert len(published_paths(spark, root, "t")) <= 3 * 4  # 80 batches: levels 0 to 3
    tables.fold_all("t", best)
    assert len(published_paths(spark, root, "t")) == 1 and read_published(spark, root, "t").count() == 3
