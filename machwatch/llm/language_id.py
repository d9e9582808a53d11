"""Language identification by rank-order profiles of letter n-grams.

A language's profile is its most frequent 1- to 3-grams in order of frequency. A
document gets the language whose profile is nearest to its own by out-of-place
distance: how many ranks each of its n-grams is away from its rank there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: N-grams in a profile.
PROFILE_GRAMS = 300
#: Documents of each language that profiles are learned from, about.
DOCUMENTS_PER_LANGUAGE = 3000
#: Characters whose n-grams are counted at once, about.
COUNTED_CHARS = 200_000

_EDGE = 1  # a word edge's code: no letter has it, and no n-gram that starts with it equals a shorter one


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's words, as numbers, with their counts. A word
    edge counts as a letter of its own."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    c = np.concatenate([[0], _letters()[codes], [0]])
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
    c[c == 0] = _EDGE
    pairs = c[:-1] << 21 | c[1:]
    triples = (pairs[:-1] << 21 | c[2:])[c[1:-1] != _EDGE]
    return np.unique(np.concatenate([c[c != _EDGE], pairs, triples]), return_counts=True)


@dataclass(frozen=True)
class Profiles:
    """Languages, every n-gram of their profiles (ascending), and its rank in
    each, ``PROFILE_GRAMS`` where it is missing."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 at distance 0, 0 if no n-gram is shared. A text
        without letters, or any text if nothing was learned, is ``und``."""
        grams, counts = letter_grams(text or "")
        if not len(grams) or not self.languages:
            return "und", 0.0
        own = grams[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], PROFILE_GRAMS)
        away = np.where(ranks == PROFILE_GRAMS, PROFILE_GRAMS, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = away.sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (PROFILE_GRAMS * len(own)))


def learn_profiles(documents: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   id_col: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE) -> Profiles:
    """Learn a profile for each value of ``lang_col``; null texts and languages
    are passed over. About ``per_language`` documents of each language are read,
    chosen by a hash of their id."""
    known = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * per_language / n) + 1)])
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < shares[F.col(lang_col)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"lang": batch.column(0).to_pandas(), "text": batch.column(1).to_pandas()})
            # Texts are counted together up to a size that bounds the memory for their n-grams.
            texts["part"] = texts.groupby("lang").text.transform(lambda t: t.str.len().cumsum() // COUNTED_CHARS)
            for (lang, _), own in texts.groupby(["lang", "part"]).text:
                grams, counts = letter_grams("\n".join(own))
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    counted = (chosen.select(lang_col, text_col).mapInArrow(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counted.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_GRAMS)
           .select("lang", "gram", "rank").toPandas())
    languages = sorted(top.lang.unique())
    grams = np.unique(top.gram.to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_GRAMS, np.int64)
    ranks[np.searchsorted(grams, top.gram), [languages.index(x) for x in top.lang]] = top["rank"]
    return Profiles(languages, grams, ranks)


def identify(text: Column | str, profiles: Profiles) -> Column:
    """``lang`` and ``score`` (0 to 1) of whole texts, as a struct."""
    @pandas_udf("struct<lang:string,score:double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang", "score"])

    return nearest(F.col(text) if isinstance(text, str) else text)
