"""Packing of tokenised documents into training sequences by minimum bin slack.

Every task packs the documents it reads, a buffer at a time, so nothing is
shuffled. Full-length pieces fill sequences of their own. For what remains of
the documents, a subset-sum table kept as bit sets finds the multiset of
remaining lengths that fills the next sequence best, and is applied as often
as the counts allow. A length without an exact fit waits for the documents of the
next buffer while the others are packed. When too many ids wait, their sequences
are filled as far as whole pieces go, and one document after another is cut up to
close the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.encoder import encoder, with_end
from rowguard.llm.ragged import binary_column, starts, take

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, each used ``counts`` times at most, whose sum comes closest to ``capacity``.

    The longest length is always in it, so that long pieces don't pile up.
    Bit ``s`` of a table row is set when some multiset of the lengths so far
    sums to ``s``; going back through the rows gives how often each is used.
    """
    first = max(counts)
    room = capacity - first
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((k for k in counts if k <= room), reverse=True):
        left = min(counts[length] - (length == first), room // length)
        times = 1
        while left > 0 and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << (length * times) & mask
            left, times = left - times, times * 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, {first: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


class _Placer:
    """Places pieces of one task: (document row, start, length) into numbered sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.placed: list[tuple[int, int, int, int, int]] = []

    def fill(self, pieces: list[tuple[int, int, int]]) -> None:
        """One sequence with these pieces, which fit."""
        offset = 0
        for doc, start, length in pieces:
            self.placed.append((doc, start, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def pack(self, doc_tokens: np.ndarray, may_wait: int) -> list[tuple[int, int, int]]:
        """Place the documents and return the pieces that wait for a better fit, which have ``may_wait`` ids at most."""
        aside: dict[int, list[tuple[int, int, int]]] = {}
        waiting: dict[int, list[tuple[int, int, int]]] = {}
        for doc, n in enumerate(doc_tokens.tolist()):
            whole = n - n % self.capacity
            for start in range(0, whole, self.capacity):
                self.fill([(doc, start, self.capacity)])
            if n > whole:
                waiting.setdefault(n - whole, []).append((doc, whole, n - whole))
        while waiting:
            used = fullest({k: len(v) for k, v in waiting.items()}, self.capacity)
            if sum(k * n for k, n in used.items()) < self.capacity:
                longest = max(waiting)
                aside[longest] = waiting.pop(longest)
                continue
            for _ in range(min(len(waiting[k]) // n for k, n in used.items())):
                self.fill([waiting[k].pop() for k, n in used.items() for _ in range(n)])
            waiting = {k: v for k, v in waiting.items() if v}
        rest = self.cut(aside, may_wait)
        if sum(length for _, _, length in rest) <= may_wait:
            return rest
        self.close(rest)
        return []

    def cut(self, waiting: dict[int, list[tuple[int, int, int]]], may_wait: int) -> list[tuple[int, int, int]]:
        """Fill sequences with whole pieces and close their gaps from one that is cut up, until few enough ids are left.

        The next piece is cut only when nothing is left of the one before, so
        that most documents stay whole.
        """
        left = sum(k * len(v) for k, v in waiting.items())
        opened = None
        while left > may_wait and left >= self.capacity:
            used = fullest({k: len(v) for k, v in waiting.items()}, self.capacity)
            pieces = [waiting[k].pop() for k, n in used.items() for _ in range(n)]
            room = self.capacity - sum(length for _, _, length in pieces)
            waiting = {k: v for k, v in waiting.items() if v}
            while room:
                doc, start, length = opened or waiting[max(waiting)].pop()
                waiting = {k: v for k, v in waiting.items() if v}
                taken = min(room, length)
                pieces.append((doc, start, taken))
                opened = (doc, start + taken, length - taken) if taken < length else None
                room -= taken
            self.fill(pieces)
            left -= self.capacity
        return [*([opened] if opened else []), *(piece for k in sorted(waiting, reverse=True) for piece in waiting[k])]

    def close(self, rest: list[tuple[int, int, int]]) -> None:
        """Put the last ids, too few for a sequence, in ones whose lengths are powers of two, which need no padding."""
        left = sum(length for _, _, length in rest)
        rest = rest[::-1]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc, start, length = rest.pop()
                taken = min(room, length)
                pieces.append((doc, start, taken))
                if taken < length:
                    rest.append((doc, start + taken, length - taken))
                room -= taken
            self.fill(pieces)


def _pieces(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int, buffer_tokens: int
) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    placer = _Placer(capacity, TaskContext.get().partitionId() << 33)
    doc_ids, values, lengths, first, total = [], [], [], [], []  # buffered rows: whole documents, or what waits of one

    def flush(last: bool) -> pa.RecordBatch:
        ids, sizes = np.concatenate(values), np.concatenate(lengths)
        numbers, begun, all_tokens = pa.concat_arrays(doc_ids), np.concatenate(first), np.concatenate(total)
        waiting = np.array(placer.pack(sizes, 0 if last else max(capacity, buffer_tokens // 2)), np.int64).reshape(-1, 3)
        placed = np.array(placer.placed, np.int64).reshape(-1, 5)
        placer.placed = []
        offsets = starts(sizes)

        def cut(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begin = offsets[spans[:, 0]] + spans[:, 1]
            edges = np.stack([begin, begin + spans[:, 2]], 1).ravel()
            return take(ids, edges, np.arange(0, len(edges), 2)) if len(edges) else (ids[:0], np.zeros(1, np.int64))

        kept, doc = cut(waiting), waiting[:, 0]
        doc_ids[:], values[:], lengths[:] = [numbers.take(pa.array(doc))], [kept[0]], [waiting[:, 2]]
        first[:], total[:] = [begun[doc] + waiting[:, 1]], [all_tokens[doc]]
        doc = placed[:, 0]
        columns = [begun[doc] + placed[:, 1], placed[:, 2], all_tokens[doc], placed[:, 3], placed[:, 4]]
        return pa.RecordBatch.from_arrays(
            [numbers.take(pa.array(doc)), *map(pa.array, columns), binary_column(*cut(placed)).cast(pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
        )

    for batch in batches:
        ids, offsets = with_end(*encoder(path).encode(batch.column(1)), end_id)
        edge = 0
        while edge < batch.num_rows:
            end = max(edge + 1, int(np.searchsorted(offsets, offsets[edge] + buffer_tokens, side="right")) - 1)
            doc_ids.append(batch.column(0)[edge:end])
            values.append(ids[offsets[edge] : offsets[end]])
            lengths.append(np.diff(offsets[edge : end + 1]))
            first.append(np.zeros(end - edge, np.int64))
            total.append(lengths[-1])
            edge = end
            if sum(map(len, values)) >= buffer_tokens:
                yield flush(last=False)
    if doc_ids:
        yield flush(last=True)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 4096, buffer_tokens: int = 1 << 20
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    Each ``text``, null counting as empty, is encoded with the tokenizers
    file at path ``vocabulary`` and followed by ``end_id``. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its
    sequence, and ``token_ids`` holds its ids as little-endian unsigned 32-bit
    integers. A sequence holds ``capacity`` ids, or a power of two for the few
    that a task has left. Rows that share a ``doc_id``, or have none, are packed
    as documents of their own. A task holds ``buffer_tokens`` ids and one more
    document at a time.
    """
    run = partial(_pieces, path=vocabulary, end_id=end_id, capacity=capacity, buffer_tokens=buffer_tokens)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(run, PIECES)
