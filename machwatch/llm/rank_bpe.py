"""Byte-level BPE by ranks, merging many words at once in padded matrices.

A ``.tiktoken`` file ranks byte strings; a word's two neighbouring tokens merge if
their joined bytes have a rank, the lowest rank first and the leftmost among equals.
Here the distinct words of a block of texts are sorted into buckets by length, each a
matrix with one padded row per word. In each round every row merges its own best pair,
found by a hashed lookup of all pairs, so all rows get shorter by one column together.
"""

from __future__ import annotations

import base64
import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: How the rank files' tokenizers split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose words are merged together.
BLOCK_CHARS = 2_000_000
#: Cells of one matrix.
MATRIX_CELLS = 1_000_000
#: Words of more bytes are merged by themselves, all equal pairs in one round.
LONG_WORD = 1024

_NONE = np.iinfo(np.int32).max  # the rank of two tokens that do not merge
_PAD = -1


class PairTable:
    """Ranks of token pairs in an open-addressing hash table of numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[(left << 32) + right] = rank
        self._bits = max(4, (4 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, _PAD, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, np.int32)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):  # of the keys that want one free slot, the last gets it
            free = self._keys[slots] == _PAD
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids, ``_NONE`` where they do not merge."""
        keys = (left.astype(np.int64) << 32) + right
        slots = self._slots(keys)
        held = self._keys[slots]
        ranks = np.where(held == keys, self._ranks[slots], _NONE)
        open_ = np.nonzero((held != keys) & (held != _PAD))
        slots, keys = slots[open_], keys[open_]
        while len(keys):
            slots = self._next(slots)
            held = self._keys[slots]
            found, more = held == keys, (held != keys) & (held != _PAD)
            ranks[tuple(o[found] for o in open_)] = self._ranks[slots[found]]
            open_, slots, keys = tuple(o[more] for o in open_), slots[more], keys[more]
        return ranks


class RankCodec:
    """Encodes and decodes by ranks; ids are the ranks, without special tokens."""

    def __init__(self, definition: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
        self._ids = ranks
        self._pairs = PairTable(ranks)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._words = regex.compile(WORD_PATTERN)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_sizes = np.array([len(t) for t in tokens], np.int64)
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts, unsigned 32-bit. Null is empty."""
        texts = list(texts)
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for owners, parts in _blocks(texts):
            words, ends = [], []
            for part in parts:
                words += self._words.findall(part)
                ends.append(len(words))
            ids, word_ends = self._encode_words(words)
            for owner, own in zip(owners, np.split(ids, word_ends[ends[:-1]])):
                found[owner].append(own)
        return [np.concatenate(f) if f else np.zeros(0, np.uint32) for f in found]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word's ids start,
        followed by where the last word's end."""
        index: defaultdict[str, int] = defaultdict()
        index.default_factory = index.__len__  # a new word gets the next number
        codes = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        raw = [w.encode() for w in index]
        known = np.array([self._ids.get(w, _PAD) for w in raw], np.int32)
        sizes = np.where(known == _PAD, 0, 1)
        pieces, owners = [known[known != _PAD]], [np.flatnonzero(known != _PAD)]
        for rows, merged in self._merged(raw, np.flatnonzero(known == _PAD)):
            real = merged != _PAD
            sizes[rows] = real.sum(1)
            pieces.append(merged[real])
            owners.append(np.repeat(rows, sizes[rows]))
        order = np.argsort(np.concatenate(owners), kind="stable")
        ids = np.concatenate(pieces)[order].astype(np.uint32)
        taken = _ranges(np.cumsum(sizes)[codes] - sizes[codes], sizes[codes])
        return ids[taken], np.concatenate([[0], np.cumsum(sizes[codes])])

    def _merged(self, raw: list[bytes], rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the words ``raw[rows]``, bucket by bucket: rows of a matrix of ids."""
        sizes = np.array([len(raw[r]) for r in rows], np.int64)
        order = np.argsort(sizes, kind="stable")
        rows, sizes = rows[order], sizes[order]
        start = 0
        while start < len(rows):
            if sizes[start] > LONG_WORD:
                own = self._byte_ids[np.frombuffer(raw[rows[start]], np.uint8)]
                yield rows[start:start + 1], self._merge_long(own)[None, :]
                start += 1
                continue
            width = min(int(sizes[start] * 1.25) + 1, LONG_WORD)
            end = min(int(np.searchsorted(sizes, width, "right")), start + max(1, MATRIX_CELLS // width))
            text = b"".join(raw[r].ljust(width, b"\0") for r in rows[start:end])
            ids = self._byte_ids[np.frombuffer(text, np.uint8)].reshape(-1, width)
            ids[np.arange(width) >= sizes[start:end, None]] = _PAD
            yield rows[start:end], self._merge_rows(ids)
            start = end

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row's leftmost pair of lowest rank, round by round, until
        no row has one left."""
        done = np.full_like(ids, _PAD)
        rows = np.arange(len(ids))
        # ranks[r, i]: of tokens i and i + 1; the last column has no neighbour.
        ranks = np.full_like(ids, _NONE)
        ranks[:, :-1] = self._pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            merging = best != _NONE
            if not merging.all():
                done[rows[~merging], :ids.shape[1]] = ids[~merging]
                rows, ids, ranks, at, best = (a[merging] for a in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            line, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[line, at] = best
            keep = np.arange(width + 1) != at[:, None] + 1
            ids, ranks = ids[keep].reshape(-1, width), ranks[keep].reshape(-1, width)
            ranks[line, at] = _NONE
            near = np.flatnonzero(at < width - 1)
            ranks[near, at[near]] = self._pairs.rank(best[near], ids[near, at[near] + 1])
            near = np.flatnonzero(at > 0)
            ranks[near, at[near] - 1] = self._pairs.rank(ids[near, at[near] - 1], best[near])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long row: all pairs of the lowest rank in one round, where
        that gives what merging them one by one from the left would."""
        while True:
            ranks = self._pairs.rank(ids[:-1], ids[1:])
            best = ranks.min(initial=_NONE)
            if best == _NONE:
                return ids
            at = np.flatnonzero(ranks == best)
            # Pairs that overlap, as in a run of one letter: every second merges.
            nth = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, nth, 0))
            at = at[(nth - run) % 2 == 0]
            merged = _replace(ids, at, best)
            # A new pair of lower rank would have merged before the later ones.
            between = self._pairs.rank(np.array([best]), ids[at[:1]])[0]
            if len(at) > 1 and min(between, self._pairs.rank(merged[:-1], merged[1:]).min(initial=_NONE)) < best:
                merged = _replace(ids, at[:1], best)
            ids = merged

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of token ids."""
        ids = ids.astype(np.int64)
        return self._token_bytes[_ranges(self._token_starts[ids], self._token_sizes[ids])].tobytes()


def _replace(ids: np.ndarray, at: np.ndarray, token: int) -> np.ndarray:
    """Replace the tokens at ``at`` and the ones after them by ``token``."""
    out = ids.copy()
    out[at] = token
    return np.delete(out, at + 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts, with the positions of the texts they belong to, in blocks of
    about ``BLOCK_CHARS``. Longer texts are cut before a space that follows other
    text, where a word always ends."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = text.find(" ", start + BLOCK_CHARS)
            while cut > 0 and text[cut - 1].isspace():
                cut = text.find(" ", cut + 1)
            end = cut if cut > 0 else len(text)
            owners.append(owner)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= BLOCK_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


@functools.lru_cache(maxsize=2)
def _codec(definition: bytes) -> RankCodec:
    """One codec per Python worker and rank file."""
    return RankCodec(definition)


def read_ranks(path: str) -> bytes:
    """The rank file, read once where the job starts; it is about a megabyte and
    travels with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def _as_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u4", copy=False).tobytes()


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column as BINARY, little-endian unsigned 32-bit
    integers. Null and empty texts have none."""
    definition = read_ranks(ranks_path)

    @pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_as_bytes(i) for i in _codec(definition).encode(texts)], dtype=object)

    return encoded(F.col(text) if isinstance(text, str) else text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The UTF-8 bytes, as BINARY, of a column of token ids as ``encode`` writes
    them; null gives none."""
    definition = read_ranks(ranks_path)

    @pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([_codec(definition).decode(np.frombuffer(r or b"", "<u4")) for r in rows], dtype=object)

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (bytes) of every document, one row each,
    repeated documents included.

    Ids are decoded where they were made: ``encode`` and ``decode`` one after the other
    would hold two Python processes and their tables for every task.
    """
    definition = read_ranks(ranks_path)

    @pandas_udf("struct<ids:binary,decoded:binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition)
        for texts in batches:
            ids = codec.encode(texts)
            yield pd.DataFrame({"ids": [_as_bytes(i) for i in ids], "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return (documents.select(F.col(id_col).alias("doc_id"), both(text_col).alias("both"))
            .select("doc_id", "both.ids", "both.decoded"))
