"""Byte-pair encoding and decoding with forced cuts.

A byte pair that occurs inside no vocabulary token can never be merged across.
Where such a pair is also a place that the tokenizer's own word split respects,
a text may be cut for certain: the fragments are encoded independently and their
ids concatenated. Texts of any length so cost bounded memory and linear time.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

#: Characters in a fragment, at most, where the text has a certain cut.
FRAGMENT_CHARS = 128
#: Fragments longer than this, for want of a certain cut, go to the tokenizers library.
UNBROKEN_CHARS = 8192
#: How byte-level tokenizers of this family split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: itself
    where it is one in Latin-1, else the next free code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with a byte-level ``tokenizers`` file, held as text.

    Ids equal those of the tokenizers library without added special tokens; the
    strings of special tokens inside a text become their ids, as there.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in self.special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=self.special)
        self._definition = definition
        self.token_bytes = dict(zip(ranks.values(), ranks))
        #: uncut[a, b]: byte b follows byte a inside some token.
        self.uncut = np.zeros((256, 256), bool)
        for token in [*ranks, *(s.encode() for s in self.special)]:
            codes = np.frombuffer(token, np.uint8)
            self.uncut[codes[:-1], codes[1:]] = True

    @functools.cached_property
    def _library(self) -> Tokenizer:
        """The library's own encoder, built only where a text needs it."""
        library = Tokenizer.from_str(self._definition)
        library.no_padding()
        library.no_truncation()
        return library

    def _certain(self, before: str, after: str) -> bool:
        """Whether a text may be cut between these two characters: no token
        holds the pair, and the word split puts no token or look-ahead across
        it, or only a run of ASCII letters, which splits cleanly."""
        split = (after == " " and not before.isspace()
                 or before.isascii() and after.isascii() and before.isalpha() and after.isalpha())
        return split and not self.uncut[before.encode("utf-8", "replace")[-1], after.encode()[0]]

    def fragments(self, text: str) -> Iterator[str]:
        """Cut a text at certain places into pieces of ``FRAGMENT_CHARS``, or half
        of a shorter text, or as few more as its next certain place allows."""
        start, size = 0, max(1, min(FRAGMENT_CHARS, len(text) // 2))
        while len(text) - start > size:
            end = start + size
            near = next((p for p in range(end, start + 1, -1) if self._certain(text[p - 1], text[p])), None)
            cut = near or next((p for p in range(end + 1, len(text)) if self._certain(text[p - 1], text[p])), None)
            if cut is None:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text, unsigned 32-bit. Null is empty."""
        parts = [self._encode_fragment(f) for f in self.fragments(text or "") if f]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def _encode_fragment(self, fragment: str) -> np.ndarray:
        if len(fragment) > UNBROKEN_CHARS:  # one unbroken run: the library's merge queue stays near linear
            return np.array(self._library.encode(fragment, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(fragment, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return self._fast.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per Python worker and tokenizer."""
    return Codec(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read once where the job starts; it is a few
    megabytes and travels with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column as BINARY, little-endian unsigned 32-bit
    integers (``numpy.frombuffer(ids, '<u4')``). Null and empty texts have
    none."""
    definition = read_definition(tokenizer_path)

    @pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(definition)
        for texts in batches:
            yield pd.Series([own.encode(t).astype("<u4", copy=False).tobytes() for t in texts], dtype=object)

    return encoded(F.col(text) if isinstance(text, str) else text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Text of a column of token ids as ``encode`` writes them; null gives an
    empty text."""
    definition = read_definition(tokenizer_path)

    @pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(definition)
        for rows in batches:
            yield pd.Series([own.decode(np.frombuffer(r or b"", "<u4")) for r in rows], dtype=object)

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document, one row each."""
    ids = documents.select(F.col(id_col).alias("doc_id"), encode(text_col, tokenizer_path).alias("ids"))
    return ids.withColumn("decoded", decode("ids", tokenizer_path))
