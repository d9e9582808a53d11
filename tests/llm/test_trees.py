"""The Merkle manifest, the prefix trie and rank encoding against plain versions of
themselves, on small rows made up for these tests."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from machwatch.llm import merkle, prefix_trie, rank_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=rank_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    parts = ["'ll", "qz", "  ", "\n", " ", "é", "12", "...", "<|endoftext|>", "日本", "　", "😀", "\0", " \0", "straße", "ab"]
    return [None, "", " ", "a\0", "word " * 3000, "x" * 9000, "aab" * 2000, "abcd" * 1000, "日本語" * 900,
            *["".join(rng.choices(parts, k=60)) for _ in range(100)],
            *["".join(rng.choices("abet", k=1500)) for _ in range(5)], "ab", "ab"]


def test_rank_encoding_equals_the_library_and_decodes(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = rank_bpe.round_trip(docs, RANKS).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for r, text in zip(got, texts):
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(r["decoded"]) == (text or "").encode()
    assert rank_bpe.round_trip(docs.limit(0), RANKS).count() == 0
    apart = docs.withColumn("ids", rank_bpe.encode("text", RANKS)).withColumn("decoded", rank_bpe.decode("ids", RANKS))
    assert [tuple(r) for r in apart.select("doc_id", "ids", "decoded").orderBy("doc_id").collect()] == [tuple(r) for r in got]


def test_small_blocks_and_single_words_merge_alike(monkeypatch, library):
    """Texts cut at every chance, and every word merged by itself."""
    codec = rank_bpe.RankCodec(rank_bpe.read_ranks(RANKS))
    monkeypatch.setattr(rank_bpe, "BLOCK_CHARS", 7)
    monkeypatch.setattr(rank_bpe, "LONG_WORD", 3)
    for text, ids in zip(odd_texts(), codec.encode(odd_texts())):
        assert ids.tolist() == library.encode_ordinary(text or "")


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    """Groups of one leaf, of a run, and of several levels; a null group and key,
    repeated rows, and columns named like the manifest's own."""
    monkeypatch.setattr(merkle, "BLOCK", 50)
    sizes = {None: 3, "": 1, "one": 1, "run": 16, "two": 17, "éa": 300, **{f"s{i}": 2 for i in range(14)}}
    rows = [(i % 40 or None, g, f"row {i // 2}") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "id int, site string, text string, root string, row string")
    docs = docs.withColumn("leaf", merkle.row_digest("id", "site", "text"))
    docs = docs.withColumn("now", F.when(F.col("id") % 7 == 0, F.sha2("text", 256)).otherwise(F.col("leaf")))
    got = merkle.verify(merkle.manifest(docs, group="site", order="id"), "now").collect()

    groups = defaultdict(list)
    for r in docs.collect():
        groups[r["site"]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r["id"] is not None, r["id"] or 0, r["leaf"]))
    trees = [_levels([r["leaf"] for r in groups[g]]) for g in names]
    upper = _levels([t[-1][0] for t in trees])
    want = []
    for place, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(groups[name]):
            digest, siblings = row["now"], ""
            for levels, at in ((tree, i), (upper, place)):
                for level in levels[:-1]:
                    run, slot = level[at // 16 * 16:][:16], at % 16
                    siblings += "".join(run[:slot] + run[slot + 1:])
                    digest, at = _hash("".join(run[:slot] + [digest] + run[slot + 1:])), at // 16
            want.append((row["leaf"], tree[-1][0], upper[-1][0], _hash(siblings), digest, row["now"] == row["leaf"]))
    assert sorted((r["row"]["leaf"], *r[1:]) for r in got) == sorted(want)


def test_manifest_of_no_rows_and_of_one(spark):
    one = spark.createDataFrame([(1, None)], "id int, site string").withColumn("leaf", merkle.row_digest("id", "site"))
    r = merkle.verify(merkle.manifest(one, "site", "id"), "leaf").first()
    assert r["root"] == r["subroot"] == r["folded_root"] == _hash("1:1-") and r["proof_sha256"] == _hash("")
    assert merkle.verify(merkle.manifest(one.limit(0), "site", "id"), "leaf").count() == 0


def _plain_trie(chats):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in chats.items():
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        return [node] + [n for c in children[node] for n in below(c)]

    for node, own in members.items():
        subtree = below(node)
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
               sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
               _hash(",".join(map(str, sorted(ends[node])))))


@pytest.mark.parametrize("shards", [1, 9])
def test_trie_equals_a_plain_one(spark, monkeypatch, shards):
    """Copies that fill several shards, prefixes of others, a chat without turns;
    the queue spills after three rows. The chats are made up for the test."""
    monkeypatch.setattr(prefix_trie, "QUEUE_ROWS", 3)
    rng = random.Random(2)
    chats = {i: tuple((rng.choice(["user", ""]), rng.choice(["hé", "no", ""])) for _ in range(rng.randint(0, 5))) for i in range(200)}
    chats |= {i: (("user", "copy"), ("assistant", "of many")) for i in range(200, 500)}
    turns = [(c, t or None, role or None, text or None, "x") for c, own in chats.items() for t, (role, text) in enumerate(own)]
    turns.append((None, 1, "user", "of no conversation", "x"))
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_trie.prefix_trie(df, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(got, key=str) == sorted(_plain_trie(chats), key=str)
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_queue_returns_everything_in_order(monkeypatch):
    rng = random.Random(1)
    queue, items = prefix_trie.SpillingQueue(rows=10), [(rng.randint(0, 50), i) for i in range(5000)]
    for item in items:
        queue.push(item)
    got = [item for key in range(51) for item in sorted(queue.take((key,)))]
    assert got == sorted(items)
