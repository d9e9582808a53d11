"""The corpus pipeline on small folders with odd rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from machwatch.session import new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that the operators add to documents, here as the documents' own.
OWN = ["quality", "evidence", "prior", "site_rate", "spans", "component_id", "fingerprint", "Rate", "label"]
WORDS = ("the river runs slowly past an old mill where people of our town walk along its green bank on quiet evenings "
         "while children play under tall trees and watch small boats carry bread fruit and letters to villages").split()


def prose(seed: int) -> str:
    """Sentences that share no run of words with those of another seed, or few."""
    own = random.Random(seed)
    return " ".join(" ".join(own.sample(WORDS, 12)).capitalize() + "." for _ in range(6))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: good prose, junk, a copy, a secret, nulls in every column
    and repeated rows."""
    rows = [(i, prose(i), "en", "site", 400) for i in range(10)]
    rows += [(i, "$$ 000 ## ||| 111 %%% " * 9, "en", "junk", 180) for i in range(20, 30)]
    rows += [(40, rows[3][1], "en", "site", 200), (41, prose(41) + " password = hunter2secret", None, "site", 130),
             (42, None, "en", "site", None), (None, prose(50), "en", None, 100), (43, "", None, None, 0),
             rows[5], rows[5]]
    path = new_run_dir(spark, "test_corpus")
    own = [F.lit(f"own {c}").alias(c) for c in OWN]
    spark.createDataFrame(rows, SCHEMA).select("*", *own).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 20)) for i in [*range(10), *range(20, 30)]] + [(None, 1), (41, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_on_all_documents(spark, folder):
    """Every stage takes the whole table, keeps its columns and changes what it is for."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES[:-1]}
    rows = {name: df.collect() for name, df in kept.items()}
    ids = {name: Counter(r["doc_id"] for r in found) for name, found in rows.items()}
    for name, df in kept.items():
        assert df.schema == docs.schema, name
        assert all(r[c] == f"own {c}" for r in rows[name] for c in OWN), name
        assert {*range(10), 41, None} <= ids[name].keys(), name
    assert not ids["quality classifier"].keys() & set(range(20, 30)) and ids["quality classifier"][5] == 3
    assert not ids["language ID"].keys() & {42, 43}
    assert ids["SimHash near-dedup"][5] == 1 and 40 not in ids["SimHash near-dedup"]
    redacted = next(r for r in rows["secret scans"] if r["doc_id"] == 41)
    assert redacted["text"].endswith(" [assign]") and redacted["n_chars"] == len(redacted["text"])
    assert len(rows["secret scans"]) == docs.count()


def test_run_packs_what_is_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in pieces}
    assert ids >= {*range(10), 41, None} and not ids & {*range(20, 30), 40, 42, 43}


def test_run_without_documents(spark):
    path = new_run_dir(spark, "test_no_corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
