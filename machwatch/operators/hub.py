"""The hub's jobs over decoded frames: the 5-second relay of labelled
upload requests, the status snapshot and the live page's held ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machwatch.functions.numeric import finite_or_null, round_half_away
from machwatch.functions.rules import DEFAULT_LIMITS, Limits, band, health_rule
from machwatch.operators.export import upload_query
from machwatch.operators.live import at_latest_time, epoch_window_start, last_per_group
from machwatch.session import broadcast_if_small

_FRAME = ["frame_id", "received_at", "temperature", "humidity", "sound"]


def relayed_frames(frames: DataFrame, seconds: int = 5, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per machine and epoch-aligned window of ``received_at``, the last
    decoded frame (ties to the larger frame_id) with its threshold label on the
    unrounded values."""
    w = frames.withColumn("window_start", epoch_window_start("received_at", seconds))
    last = last_per_group(w, ["machine_id", "window_start"], _FRAME, ts="received_at", tie="frame_id")
    return last.withColumn("health", health_rule(limits=limits))


def relay(frames: DataFrame, seconds: int = 5, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The relayed frames, each with its upload query string."""
    return relayed_frames(frames, seconds, limits).select(
        "machine_id", "window_start", "frame_id", "temperature", "humidity", "sound", "health",
        upload_query(F.col("temperature"), F.col("humidity"), F.col("sound").cast("string"),
                     F.col("health")).alias("query"))


def uploaded_readings(frames: DataFrame, seconds: int = 5) -> DataFrame:
    """The relayed frames as the log receives them: two decimals, infinities
    missing, at the time when the hub received the frame."""
    metrics = [finite_or_null(round_half_away(F.col(m), 2)).alias(m) for m in ("temperature", "humidity")]
    return relayed_frames(frames, seconds).select(
        F.col("frame_id").alias("reading_id"), "machine_id", F.col("received_at").alias("ts"), *metrics,
        F.col("sound").cast("double").alias("sound"), "health")


def snapshot(frames: DataFrame, digits: int = 1) -> DataFrame:
    """Each machine's latest decoded frame, rounded for display."""
    latest = at_latest_time(frames, ["machine_id"], ts="received_at")
    last = last_per_group(latest, ["machine_id"], _FRAME, ts="received_at", tie="frame_id")
    return last.select("machine_id", "received_at", "frame_id",
                       round_half_away(F.col("temperature"), digits).alias("temperature"),
                       round_half_away(F.col("humidity"), digits).alias("humidity"),
                       "sound")


def live_page(frames: DataFrame, ticks: int = 31, every_seconds: int = 2,
              limits: Limits = DEFAULT_LIMITS, factor: float = 1.5) -> DataFrame:
    """Per machine, the latest ``ticks`` epoch-aligned instants up to its
    last frame, each with the frame held at that instant (latest
    ``received_at`` ≤ tick, ties to the larger frame_id), rounded for display
    and banded.

    Two aggregates over machine and time alone find each machine's tick range
    and the time of the frame in force at its start. Only frames from there on
    are read in full and ordered, so a busy machine's history is neither
    shuffled nor sorted.
    """
    step = every_seconds * 1_000_000
    span = (ticks - 1) * step
    last_us = F.unix_micros(F.max("received_at"))
    ranges = broadcast_if_small(
        frames.groupBy("machine_id").agg((last_us - F.pmod(last_us, F.lit(step))).alias("_t_hi"))
        .withColumn("_t_lo", F.col("_t_hi") - F.lit(span)), "tick-ranges")
    t_lo = F.timestamp_micros("_t_lo")
    held_from = F.max(F.when(F.col("received_at") <= t_lo, F.col("received_at")))
    ranges = broadcast_if_small(
        frames.select("machine_id", "received_at").join(ranges, "machine_id")
        .groupBy("machine_id", "_t_lo", "_t_hi").agg(held_from.alias("_from"))
        .withColumn("_from", F.coalesce("_from", t_lo)), "held-ranges")
    needed = ranges.select(F.col("machine_id").alias("_machine"), "_from", F.timestamp_micros("_t_hi").alias("_to"))
    held = (frames.join(needed, (F.col("machine_id") == F.col("_machine"))
                        & F.col("received_at").between(F.col("_from"), F.col("_to")), "left_semi")
            .join(ranges, "machine_id"))
    w = Window.partitionBy("machine_id").orderBy("received_at", "frame_id")
    nxt = F.unix_micros(F.lead("received_at").over(w))
    rel = F.greatest(F.unix_micros("received_at"), F.col("_t_lo")) - F.col("_t_lo")
    first = F.col("_t_lo") + ((rel + F.lit(step - 1)) / F.lit(step)).cast("long") * step
    upper = F.least(F.coalesce(nxt - 1, F.col("_t_hi")), F.col("_t_hi"))
    last = F.col("_t_lo") + F.floor((upper - F.col("_t_lo")) / F.lit(step)).cast("long") * step
    covered = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    out = held.withColumn("_ticks", covered).select(
        "machine_id", F.explode("_ticks").alias("_tick"), *_FRAME)
    t = round_half_away(F.col("temperature"), 1)
    h = round_half_away(F.col("humidity"), 1)
    return out.select(
        "machine_id", F.timestamp_micros("_tick").alias("tick"), "frame_id",
        t.alias("temperature"), h.alias("humidity"), "sound",
        band(t, limits.temperature, factor).alias("temperature_band"),
        band(h, limits.humidity, factor).alias("humidity_band"),
        band(F.col("sound").cast("double"), limits.sound, factor).alias("sound_band"))
