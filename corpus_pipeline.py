"""Prepares a document collection for training, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet, and
returns those it keeps with the columns of ``documents``; the last returns the packed
sequences. A stage can be run again by itself from its input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.llm import language_id, packing, quality, secret_scan, simhash
from machwatch.session import materialize
from machwatch.sources.tables import read_table

#: A document less like any known language than this is no text to train on.
LEAST_LANGUAGE_SCORE = 0.2


def _set_aside(docs: DataFrame, *added: str) -> DataFrame:
    """Rename the documents' own columns that an operator's results would replace."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.lower() in added})


def _restore(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, those set aside under their own names again."""
    return rows.select(*[F.col(f"_own_{c}").alias(c) if f"_own_{c}" in rows.columns else c for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more probably bad than good, by their form and
    by their source's record. Labels come from the folder's ``labels`` table."""
    rated = quality.assess(_set_aside(docs, "evidence", "site_rate", "quality", "prior"),
                           read_table(spark, sf_dir, "labels"), ["source", "lang"])
    return _restore(rated.where("quality >= 0.5"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language; name the language
    of those that have none given. Without any given language, all stay."""
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = docs.withColumn("_found", language_id.identify("text", profiles))
    return (found.where((F.col("_found.lang") != "und") & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints, over
    three-word shingles, are linked at two or fewer differing bits."""
    return simhash.drop_near_duplicates(docs, words=3, bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    found = secret_scan.scan(_set_aside(docs, "spans"))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("spans")))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return _restore(clean.withColumn("n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into training sequences of 2048 tokens; the tokenizer file
    is in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=2048, end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
