"""Binary node frames: 12-byte little-endian payloads of float32
temperature, float32 humidity and int32 sound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 12


def _le_uint32(payload: Column, offset: int) -> Column:
    """Unsigned 32-bit little-endian integer at byte ``offset`` (0-based)."""
    h = F.hex(F.substring(payload, offset + 1, 4))
    swapped = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    return F.conv(swapped, 16, 10).cast("bigint")


def float32_from_bits(bits: Column) -> Column:
    """IEEE-754 single-precision value of 32 bits, exactly, as a double:
    zeros, subnormals, infinities and NaN included."""
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    normal = sign * (mantissa + F.lit(1 << 23)).cast("double") * F.pow(F.lit(2.0), exponent - 150)
    subnormal = sign * mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149))
    special = F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return (F.when(exponent == 255, special)
            .when(exponent == 0, subnormal)
            .otherwise(normal))


def int32_from_bits(bits: Column) -> Column:
    """Two's-complement value of 32 bits."""
    return F.when(bits >= F.lit(1 << 31), bits - F.lit(1 << 32)).otherwise(bits).cast("int")


def is_nan_bits(bits: Column) -> Column:
    """True when 32 bits encode a NaN (all exponent bits set, mantissa not
    zero). Tested on the bits, so filters never re-evaluate the float."""
    return bits.bitwiseAND(0x7FFFFFFF) > F.lit(0x7F800000)


def _words(frames: DataFrame, payload: str = "payload") -> DataFrame:
    p = F.col(payload)
    ok = F.length(p) == FRAME_BYTES
    return frames.withColumns({
        "length": F.length(p).cast("int"),
        "_w0": F.when(ok, _le_uint32(p, 0)),
        "_w1": F.when(ok, _le_uint32(p, 4)),
        "_w2": F.when(ok, _le_uint32(p, 8)),
    })


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames of exactly 12 bytes with both floats read, decoded. Sound is
    not checked; infinities, subnormals, zeros and negative sounds stay.
    Retransmissions stay separate rows."""
    w = _words(frames)
    good = w.where((F.col("length") == FRAME_BYTES) & ~is_nan_bits(F.col("_w0")) & ~is_nan_bits(F.col("_w1")))
    return good.withColumns({
        "temperature": float32_from_bits(F.col("_w0")),
        "humidity": float32_from_bits(F.col("_w1")),
        "sound": int32_from_bits(F.col("_w2")),
    }).drop("_w0", "_w1", "_w2", "length", "payload")


def reject_frames(frames: DataFrame) -> DataFrame:
    """Frames ``decode_frames`` drops, with the first reason that applies:
    'null' payload, wrong 'length', or 'failed_read' (a NaN float)."""
    w = _words(frames)
    reason = (F.when(F.col("payload").isNull(), "null")
              .when(F.col("length") != FRAME_BYTES, "length")
              .when(is_nan_bits(F.col("_w0")) | is_nan_bits(F.col("_w1")), "failed_read"))
    return w.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
            .select("frame_id", "machine_id", "received_at", "length", "reason")
