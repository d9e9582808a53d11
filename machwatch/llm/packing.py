"""Packing token streams into training sequences by dynamic programming.

Documents keep their order. Each task concatenates the tokens of its documents
and chooses where sequences end: at a document's end for free, at a sentence's
end for a small truncation penalty, elsewhere for a larger one. The choice with
the least padding plus penalties is found with a monotone queue over the window
of one sequence, so time is linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from machwatch.llm.bpe import codec, read_definition

#: Penalties, in tokens of padding.
SENTENCE_CUT, MIDDLE_CUT = 2.0, 12.0
#: A stretch without a sentence end offers a cut every so many tokens.
MIDDLE_STEP = 64
#: Tokens planned at once. What the last open sequence holds moves on.
PLAN_TOKENS = 1_000_000


def plan_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> tuple[list[int], np.ndarray]:
    """Choose sequence ends among ``places`` (ascending, more than 0, at most
    ``length`` apart) for a stream that starts at 0.

    best[j] = penalty[j] + min over i of best[i] + padding of the window (i, j].
    The padding is length - (places[j] - places[i]), so the minimum is that of
    best[i] + places[i] over a sliding window: the front of a monotone queue.
    Returns each place's best predecessor (-1: the start) and its cost.
    """
    before, cost = [], []
    queue = deque([(0.0, 0, -1)])  # best + place, place, index
    for j, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist())):
        while queue[0][1] < place - length:
            queue.popleft()
        front = queue[0]
        best = front[0] + length - place + penalty
        before.append(front[2])
        cost.append(best)
        key = best + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    return before, np.array(cost)


def cut_places(document_ends: np.ndarray, sentence_ends: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """All places where a sequence may end, and their penalties."""
    places = np.union1d(document_ends, sentence_ends)
    places = places[places > 0]
    starts = np.concatenate([[0], places])
    gaps = np.diff(np.concatenate([starts, [total]]))
    wide = np.flatnonzero(gaps > MIDDLE_STEP)
    middle = [np.arange(starts[i] + MIDDLE_STEP, starts[i] + gaps[i], MIDDLE_STEP) for i in wide]
    every = np.union1d(places, np.concatenate([*middle, [total]])).astype(np.int64)
    penalties = np.where(np.isin(every, document_ends), 0.0,
                         np.where(np.isin(every, sentence_ends), SENTENCE_CUT, MIDDLE_CUT))
    return every, penalties


def sequence_ends(document_ends: np.ndarray, sentence_ends: np.ndarray, total: int, length: int,
                  last: bool) -> np.ndarray:
    """Ends of the sequences planned for a stream of ``total`` tokens.

    The last window is left open for what follows. At the stream's ``last``
    part it is cut into sizes that are powers of two, which need no padding.
    """
    ends: list[int] = []
    if total > length:
        places, penalties = cut_places(document_ends, sentence_ends, total)
        before, cost = plan_cuts(places, penalties, length)
        open_from = int(np.searchsorted(places, total - length))
        at = open_from + int(np.argmin(cost[open_from:]))
        while at >= 0:
            ends.append(int(places[at]))
            at = before[at]
        ends.reverse()
    if last:
        done = ends[-1] if ends else 0
        while done < total:
            done += 1 << ((total - done).bit_length() - 1)
            ends.append(done)
    return np.array(ends, np.int64)


def pack(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, each followed by ``end_id``, into sequences
    of at most ``length`` tokens (a power of two).

    Returns one row per piece, a stretch of one document in one sequence:
    ``doc_id``; ``start``, the document's tokens before it; ``length``;
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence, without gaps
    from 0; ``ids`` themselves. Null and empty texts are their ``end_id`` alone.
    Rows keep their order within an input partition, and sequences don't cross
    partitions, so nothing is shuffled. A sequence whose size is a power of two
    needs no padding; all others are to be padded to ``length``.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    definition = read_definition(tokenizer_path)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        sentence_end = np.zeros(max([*own.token_bytes, *own.special.values(), end_id]) + 1, bool)
        for i, token in own.token_bytes.items():
            sentence_end[i] = token.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in token
        sequence = TaskContext.get().partitionId() << 40
        # Documents not fully packed yet: id, tokens in all, start of what is held, ids held.
        held: list[tuple[int | None, int, int, np.ndarray]] = []
        size = 0

        def plan(last: bool) -> pa.RecordBatch:
            nonlocal held, size, sequence
            ids = np.concatenate([h[3] for h in held])
            doc_ends = np.cumsum([len(h[3]) for h in held])
            ends = sequence_ends(doc_ends, np.flatnonzero(sentence_end[ids]) + 1, len(ids), length, last)
            done = int(ends[-1]) if len(ends) else 0
            stops = np.union1d(ends, doc_ends[doc_ends <= done]).astype(np.int64)
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[:len(stops)]
            doc = np.searchsorted(doc_ends, starts, side="right")
            doc_starts = np.concatenate([[0], doc_ends[:-1]])
            nth = np.searchsorted(ends, starts, side="right")
            sequence_starts = np.concatenate([[0], ends])
            raw = memoryview(ids.astype("<u4", copy=False).tobytes())
            pieces = [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
            out = pa.RecordBatch.from_arrays([
                pa.array([held[d][0] for d in doc], pa.int64()),
                pa.array(starts - doc_starts[doc] + np.array([h[2] for h in held])[doc], pa.int64()),
                pa.array(stops - starts, pa.int64()),
                pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                pa.array(np.array([h[1] for h in held])[doc], pa.int64()),
                pa.array(sequence + nth, pa.int64()),
                pa.array(starts - sequence_starts[nth], pa.int64()),
                pa.array([p.tobytes() for p in pieces], pa.binary()),
            ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(ends)
            rest = int(np.searchsorted(doc_ends, done, side="right"))
            left = held[rest:]
            if left and done > doc_starts[rest]:
                doc_id, tokens, start, own_ids = left[0]
                used = done - int(doc_starts[rest])
                left[0] = (doc_id, tokens, start + used, own_ids[used:])
            held, size = left, len(ids) - done
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(own.encode(text.as_py()), np.uint32(end_id))
                for at in range(0, len(ids), PLAN_TOKENS):
                    held.append((doc_id, len(ids), at, ids[at:at + PLAN_TOKENS]))
                    size += len(held[-1][3])
                    if size >= PLAN_TOKENS:
                        yield plan(last=False)
        if held:
            yield plan(last=True)

    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint, ids binary")
    return documents.selectExpr(f"cast(`{id_col}` as bigint)", f"`{text_col}`").mapInArrow(packed, schema)
