"""The operators applied to a folder of Parquet tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machwatch.llm import (bpe, curve_search, embedding_dedup, html_text, language_id, packing, quality,
                            rank_bpe, secret_scan, simhash)
from machwatch.sources.tables import read_table


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by fingerprints of three-word
    shingles at most two bits apart."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words=3, bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    both = bpe.round_trip(read_table(spark, root, "documents"), _tokenizer())
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), _tokenizer(), length=2048, end_id=1).drop("ids")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    base = ["assign", "access", "hex"]

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in base],
                        F.sha2(secret_scan.listed(of(*base)), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by a
    checksum of their id, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_id.learn_profiles(documents.where("not held_out"))
    return (documents.select("doc_id", "held_out", language_id.identify("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Posterior quality of every document, from its form and from its source
    and the source's part in each language; ``kept`` from a half on."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    rated = quality.assess(documents, read_table(spark, root, "labels"), ["source", "lang"])
    return rated.select("doc_id", "source", "lang", "evidence", "site_rate", "quality",
                        (F.col("quality") >= 0.5).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of each hundredth one, among all others."""
    rows = read_table(spark, root, "embeddings")
    return curve_search.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return read_table(spark, root, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))


def rank_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids by a many-language rank file, and of the bytes
    decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = rank_bpe.round_trip(read_table(spark, root, "documents"), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
