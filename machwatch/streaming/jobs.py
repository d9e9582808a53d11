"""The continuous jobs.

Patterns used:

* **Append with exactly-once file sink** (frames and requests → log): the
  file sink's commit log makes a replayed batch write nothing twice.
* **Folded winners** (throttle, hub relay): each micro-batch adds the last row per
  machine and window of its own rows. Batches are folded, tier by tier, so that files
  stay few. The answer is the last row over all of them: ``max_by`` is idempotent and
  order-free, so late and replayed rows count as they should and the last open
  windows are present when the stream ends, with no state kept.
* **Current tables** (latest status, live tail): a bounded number of rows per machine,
  split by a hash of the machine. Each batch is merged with the splits of its machines,
  and only these are published again.
* **Land, then rebuild what was touched** (hourly partials, rollups, scores): each
  batch lands its rows beside those of earlier ones, then recomputes the partials of
  the hours it touched from all landed rows (copies of a reading counted once), and
  above them their days and months. Only rollup periods that hold a touched
  date are merged again, and published beside the others, which stay in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.functions.calendar import bucket
from machwatch.functions.numeric import finite_or_null, round_half_away
from machwatch.functions.rules import health_rule, metric_bands
from machwatch.ml.forest import Bundle, label_of_no_values, with_label
from machwatch.operators.export import upload_query
from machwatch.operators.live import epoch_window_start, last_per_group, recent_tail, throttle
from machwatch.operators.rollup import coarser_partials, fill_gaps, hourly_partials, merge_partials, rollup_columns
from machwatch.schema import METRICS, TIMEFRAMES
from machwatch.sources.frames import decode_frames
from machwatch.sources.requests import ingest_requests
from machwatch.sources.store import Publisher, read_published, read_rollup, rollup_table_name
from machwatch.session import discard, stage
from machwatch.streaming.sources import run

_READING = ["reading_id", "ts", "temperature", "humidity", "sound", "health"]
_FRAME = ["frame_id", "received_at", "temperature", "humidity", "sound"]


# ---------------------------------------------------------------- append jobs

def frames_to_log(frames: DataFrame) -> DataFrame:
    """Valid frames as labelled log rows: label on the unrounded values,
    then temperature and humidity rounded to two decimals."""
    d = decode_frames(frames)
    return d.select(
        "frame_id", "machine_id", F.col("received_at").alias("ts"),
        round_half_away(F.col("temperature"), 2).alias("temperature"),
        round_half_away(F.col("humidity"), 2).alias("humidity"),
        F.col("sound").cast("double").alias("sound"),
        health_rule().alias("health"))


def stream_ingest_log(frames: DataFrame, log_path: str, checkpoint: str, processing_time: str | None = None):
    """Continuously decode, validate, label and append frames to the log,
    partitioned by date."""
    rows = frames_to_log(frames).withColumn("date", F.to_date("ts"))
    writer = rows.writeStream.format("parquet").option("path", log_path).partitionBy("date").outputMode("append")
    return run(writer, checkpoint, processing_time)


def stream_request_ingest(requests: DataFrame, log_path: str, checkpoint: str, processing_time: str | None = None):
    """Continuously turn upload requests into log rows, partitioned by date."""
    rows = ingest_requests(requests).withColumn("date", F.to_date("ts"))
    writer = rows.writeStream.format("parquet").option("path", log_path).partitionBy("date").outputMode("append")
    return run(writer, checkpoint, processing_time)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).drop("date")


# ---------------------------------------------------------------- folded winners

def _last_readings(rows: DataFrame) -> DataFrame:
    return last_per_group(rows, ["machine_id", "window_start"], _READING)


def stream_throttle(log: DataFrame, out: str, checkpoint: str, seconds: int = 5,
                    processing_time: str | None = None):
    """Continuously thin readings to the last per machine and window."""
    tables = Publisher(log.sparkSession, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        tables.add(throttle(df, seconds=seconds), "throttle", _last_readings)
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_throttle(spark: SparkSession, out: str) -> DataFrame:
    """The throttled readings: the last per (machine, window) over batches."""
    return _last_readings(read_published(spark, out, "throttle")).select(
        "machine_id", "window_start", "reading_id", "ts", *[finite_or_null(F.col(m)).alias(m) for m in METRICS], "health")


def _last_frames(rows: DataFrame) -> DataFrame:
    return last_per_group(rows, ["machine_id", "window_start"], _FRAME, ts="received_at", tie="frame_id")


def stream_hub_relay(frames: DataFrame, out: str, checkpoint: str, seconds: int = 5,
                     processing_time: str | None = None):
    """Continuously relay the last valid frame per machine and window."""
    tables = Publisher(frames.sparkSession, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        windowed = decode_frames(df).withColumn("window_start", epoch_window_start("received_at", seconds))
        tables.add(_last_frames(windowed), "relay", _last_frames)
    return run(frames.writeStream.foreachBatch(batch), checkpoint, processing_time)


def _requests(spark: SparkSession, out: str) -> DataFrame:
    """The relayed frames with their label and upload request."""
    query = upload_query(F.col("temperature"), F.col("humidity"), F.col("sound").cast("string"), F.col("health"))
    return _last_frames(read_published(spark, out, "relay")).withColumn("health", health_rule()).withColumn("query", query)


def read_hub_relay(spark: SparkSession, out: str, requests_path: str | None = None) -> DataFrame:
    """The relayed requests; optionally also written one per line."""
    result = _requests(spark, out).select("machine_id", "window_start", "frame_id", *METRICS, "health", "query")
    if requests_path:
        result.select("query").write.mode("overwrite").text(requests_path)
    return result


def compact_winners(spark: SparkSession, out: str) -> DataFrame:
    """Fold all that the throttle and the relay stored under ``out`` into one row per
    source, machine and window. Rows that land later still compete with these."""
    tables = Publisher(spark, out)
    tables.fold_all("throttle", _last_readings)
    tables.fold_all("relay", _last_frames)
    kept = read_throttle(spark, out).select(
        F.lit("throttle").alias("source"), "machine_id", "window_start", F.col("reading_id").alias("id"), "ts",
        *METRICS, "health", F.lit(None).cast("string").alias("query"))
    return kept.unionByName(_requests(spark, out).select(
        F.lit("relay").alias("source"), "machine_id", "window_start", F.col("frame_id").alias("id"),
        F.col("received_at").alias("ts"), "temperature", "humidity", F.col("sound").cast("double").alias("sound"), "health", "query"))


# ---------------------------------------------------------------- current tables

#: Files that a current table's machines are dealt over, by a hash of their id. A table keeps its number.
SPLITS = 16


def _merge_current(tables: Publisher, fresh: DataFrame, name: str, latest: Callable[[DataFrame], DataFrame], splits: int) -> None:
    """Merge a batch's rows, few per machine, with those of the table's splits that
    hold the same machines, and publish only these splits again."""
    spark = tables.spark
    split = F.pmod(F.xxhash64("machine_id"), F.lit(splits)).cast("string")
    fresh, path = stage(fresh, name)
    touched = {r[0] for r in fresh.select(split).distinct().collect()}
    if touched:
        try:
            rows = read_published(spark, tables.root, name, touched).select(*fresh.columns).unionByName(fresh)
        except FileNotFoundError:
            rows = fresh
        tables.publish(latest(rows), name, split, touched)
    discard(spark, path)


def stream_latest_status(log: DataFrame, table_root: str, checkpoint: str, processing_time: str | None = None,
                         splits: int = SPLITS):
    """Continuously maintain each machine's current reading and bands in an updatable
    table of one row per machine; a batch rewrites only the splits of its machines."""
    tables = Publisher(log.sparkSession, table_root)

    def latest(rows: DataFrame) -> DataFrame:
        return last_per_group(rows, ["machine_id"], _READING)

    def batch(df: DataFrame, batch_id: int) -> None:
        _merge_current(tables, latest(df), "latest_status", latest, splits)
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_latest_status(spark: SparkSession, table_root: str) -> DataFrame:
    cur = read_published(spark, table_root, "latest_status")
    return cur.select("machine_id", "reading_id", "ts", *[finite_or_null(F.col(m)).alias(m) for m in METRICS]) \
              .select("*", *metric_bands())


def stream_live_tail(log: DataFrame, table_root: str, checkpoint: str, n: int = 31,
                     processing_time: str | None = None, splits: int = SPLITS):
    """Continuously maintain each machine's last ``n`` readings, the only state.
    A batch's rows are cut to ``n`` per machine in every task before they are
    shuffled, so a busy machine's history never meets in one place."""
    tables = Publisher(log.sparkSession, table_root)

    def latest(rows: DataFrame) -> DataFrame:
        return recent_tail(rows, n=n)

    def batch(df: DataFrame, batch_id: int) -> None:
        _merge_current(tables, latest(df), "live_tail", latest, splits)
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_live_tail(spark: SparkSession, table_root: str) -> DataFrame:
    """Each machine's current tail, ``pos`` 1 for the latest reading."""
    return read_published(spark, table_root, "live_tail").select(
        "machine_id", "pos", "reading_id", "ts", *[finite_or_null(F.col(m)).alias(m) for m in METRICS], "health")


# ---------------------------------------------------------------- partials and rollups

def _land(df: DataFrame, root: str) -> None:
    """Add a batch's rows, sorted by time, to the landed rows of their dates. Nothing
    landed is ever replaced, whichever stream or checkpoint it came from; rows that a
    replay lands again are copies, and readers count copies once. So tasks may move
    their own files into place, which spares the Spark driver moving them in turn."""
    (df.hint("rebalance", "date").sortWithinPartitions("date", "ts")
     .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("date").parquet(f"{root}/landed"))


def _date(period: str = "hour") -> Column:
    return F.date_format(period, "yyyy-MM-dd")


class Partials:
    """Mergeable partials of the landed log as a tree: hours, days and months. A batch
    rebuilds the hours that it touched, and above them only their days and months."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = ("machine_id",)):
        self.root, self.keys = root, list(keys)
        self.tables = Publisher(spark, f"{root}/partials")

    def add(self, df: DataFrame) -> list[dt.date]:
        """Land a batch and rebuild the hours between the first and the last that it
        touched on each date, from all rows landed there; copies of a reading count
        once. Returns the touched dates."""
        spark = df.sparkSession
        columns = ["reading_id", *self.keys, "ts", *METRICS, "health"]
        rows = df.select(*columns, F.to_date("ts").alias("date"))
        _land(rows, self.root)
        hour = F.date_trunc("hour", "ts")
        spans, path = stage(rows.where("ts IS NOT NULL").groupBy("date")
                            .agg(F.min(hour).alias("_lo"), F.max(hour).alias("_hi")), "touched")
        dates = sorted(r["date"] for r in spans.select("date").collect())
        if dates:
            # One row per touched date: a bounded broadcast.
            touched = F.broadcast(spans)
            landed = (spark.read.option("basePath", f"{self.root}/landed")
                      .parquet(*[f"{self.root}/landed/date={d}" for d in dates]).join(touched, "date")
                      .where((F.col("ts") >= F.col("_lo")) & (F.col("ts") < F.col("_hi") + F.expr("INTERVAL 1 HOUR"))))
            readings = (landed.where(F.col("health").isNotNull()).select(*columns).distinct()
                        .withColumns({m: finite_or_null(F.col(m)) for m in METRICS}))
            fresh = hourly_partials(readings, self.keys)
            names = [d.isoformat() for d in dates]
            try:
                stored = read_published(spark, self.tables.root, "hour", names)
            except FileNotFoundError:
                pass
            else:
                within = F.col("hour").between(F.col("_lo"), F.col("_hi"))
                fresh = fresh.unionByName(stored.join(touched, F.to_date("hour") == F.col("date"))
                                          .where(~within).select(*fresh.columns))
            self.tables.publish(fresh, "hour", _date(), names)
        discard(spark, path)
        return dates

    def add_above(self, dates: list[dt.date]) -> None:
        """Merge the touched dates' hours into days, and their days into months."""
        spark, names = self.tables.spark, [d.isoformat() for d in dates]
        months, years = sorted({n[:7] for n in names}), sorted({n[:4] for n in names})
        days = coarser_partials(read_published(spark, self.tables.root, "hour", names), "day", self.keys)
        self.tables.update(days, "day", F.date_format("hour", "yyyy-MM"), months, _date().isin(names))
        whole = coarser_partials(read_published(spark, self.tables.root, "day", months), "month", self.keys)
        self.tables.update(whole, "month", F.date_format("hour", "yyyy"), years, F.date_format("hour", "yyyy-MM").isin(months))

    def periods(self, timeframe: str, dates: list[dt.date]) -> tuple[DataFrame, set[str]]:
        """Statistics of the periods that hold one of ``dates``, and their label dates,
        merged from the coarsest partials that nest in them."""
        labels = {_period_label(d, timeframe) for d in dates}
        if timeframe == "hourly":
            level, parts = "hour", labels
        elif timeframe == "weekly":  # a week may begin in the month before its label's
            ends = [dt.date.fromisoformat(d) for d in labels]
            level, parts = "day", {d.isoformat()[:7] for e in ends for d in (e, e - dt.timedelta(days=6))}
        else:
            level, parts = "month", {d[:4] for d in labels}
        stored = read_published(self.tables.spark, self.tables.root, level, parts)
        touched = stored.where(_date(bucket("hour", timeframe)).isin(sorted(labels)))
        return merge_partials(touched, timeframe, self.keys, fill=False), labels


def read_partials_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly partials that ``stream_hourly_partials`` keeps."""
    return read_published(spark, f"{root}/partials", "hour")


def stream_hourly_partials(log: DataFrame, root: str, checkpoint: str, processing_time: str | None = None):
    """Maintain per-machine hourly partials as rows land; late and replayed
    rows included, only touched dates rewritten."""
    partials = Partials(log.sparkSession, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        partials.add(df)
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def _period_label(date: dt.date, timeframe: str) -> str:
    """Date of the period label that a date's readings fall under."""
    if timeframe == "weekly":
        date += dt.timedelta(days=6 - date.weekday())
    elif timeframe == "monthly":
        date = (date.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    elif timeframe == "yearly":
        date = date.replace(month=12, day=31)
    return date.isoformat()


def _publish_periods(tables: Publisher, rows: DataFrame, name: str, timeframe: str, labels: set[str]) -> None:
    """Publish the periods labelled ``labels`` again. Hours lie in a part per date,
    coarser periods in a part per year."""
    if timeframe == "hourly":
        tables.publish(rows, name, _date("bucket"), labels)
    else:
        tables.update(rows, name, F.date_format("bucket", "yyyy"), {d[:4] for d in labels}, _date("bucket").isin(sorted(labels)))


def stream_refresh_rollups(log: DataFrame, root: str, checkpoint: str, processing_time: str | None = "10 minutes"):
    """Keep the four per-machine rollups current: every trigger lands the new rows,
    rebuilds the touched path of the tree of partials, and publishes again only the
    periods that hold a touched date. Stored rollups have the periods with readings;
    ``read_rollups`` adds the empty ones. A failure fails the query."""
    partials = Partials(log.sparkSession, root)
    tables = Publisher(log.sparkSession, f"{root}/rollups")

    def batch(df: DataFrame, batch_id: int) -> None:
        if dates := partials.add(df):
            def publish(*timeframes: str) -> None:
                for tf in timeframes:
                    stats, labels = partials.periods(tf, dates)
                    _publish_periods(tables, stats, rollup_table_name(tf), tf, labels)

            # The hours are complete; their rollup is published while days and months are merged.
            with ThreadPoolExecutor(1) as beside:
                hourly = beside.submit(publish, "hourly")
                partials.add_above(dates)
                publish(*[tf for tf in TIMEFRAMES if tf != "hourly"])
                hourly.result()
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_rollups(spark: SparkSession, root: str) -> DataFrame:
    """The four stored rollups, told apart by ``timeframe``, with every period
    from each machine's first to its last."""
    keys = ["machine_id"]
    parts = [fill_gaps(read_rollup(spark, f"{root}/rollups", tf), tf, keys)
             .select(F.lit(tf).alias("timeframe"), *rollup_columns(keys)) for tf in TIMEFRAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_scored_rollups(log: DataFrame, root: str, checkpoint: str, bundles: Mapping[str, Bundle | None],
                          processing_time: str | None = "10 minutes"):
    """Keep the per-machine rollups of the timeframes in ``bundles`` current and
    labelled by their forest. Every trigger updates the partials, then scores the
    touched periods whose statistics changed; all others keep their stored label.
    Each timeframe is a published table of its own. A timeframe without a forest
    has null labels. A failure fails the query."""
    partials, tables = Partials(log.sparkSession, root), Publisher(log.sparkSession, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        if dates := partials.add(df):
            if set(bundles) != {"hourly"}:
                partials.add_above(dates)
            for timeframe, bundle in bundles.items():
                _publish_scored(tables, timeframe, bundle, *partials.periods(timeframe, dates))
    return run(log.writeStream.foreachBatch(batch), checkpoint, processing_time)


def _publish_scored(tables: Publisher, timeframe: str, bundle: Bundle | None, periods: DataFrame, labels: set[str]) -> None:
    spark, root, name = tables.spark, tables.root, f"scored_{timeframe}"
    columns = rollup_columns(["machine_id"])
    parts = labels if timeframe == "hourly" else {d[:4] for d in labels}
    staged: list[str] = []
    try:
        stored = read_published(spark, root, name, parts).where(_date("bucket").isin(sorted(labels)))
    except FileNotFoundError:
        scored = with_label(bundle, periods)
    else:
        changed, changed_path = stage(periods.exceptAll(stored.select(*columns)), f"changed_{timeframe}")
        staged.append(changed_path)
        kept = stored.join(changed.select("machine_id", "bucket"), ["machine_id", "bucket"], "left_anti")
        scored = kept.unionByName(with_label(bundle, changed).select(*columns, "predicted_health"))
    _publish_periods(tables, scored.select(*columns, "predicted_health"), name, timeframe, labels)
    for path in staged:
        discard(spark, path)


def read_scored(spark: SparkSession, root: str, timeframe: str, bundle: Bundle | None) -> DataFrame:
    """A scored rollup with the empty periods in between. Those look all the same
    to the model, so they share one label."""
    label = label_of_no_values(bundle, spark)
    filled = fill_gaps(read_published(spark, root, f"scored_{timeframe}"), timeframe, ["machine_id"])
    return filled.select(*rollup_columns(["machine_id"]),
                         F.coalesce("predicted_health", F.lit(label).cast("string")).alias("predicted_health"))
