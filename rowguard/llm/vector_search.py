"""Exact nearest vectors by inner product, computed with bitmaps on a bit-sliced index.

Components are rounded to integers. A block of the index keeps, for each
component and binary digit, one bitmap over its rows. A query adds the bitmaps
of its components' multiples column-wise, as binary numbers are added by hand,
which gives bitmaps of the digits of all scores. Going from the highest digit
down, rows are taken or dropped until k remain; ties at the end are settled by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.components import materialised

BLOCK_ROWS = 32_768
QUERY_ROWS = 256
_NO_ID = np.iinfo(np.int64).max


class BitSlices:
    """Bitmaps of the binary digits of integer columns, each counted from its smallest value."""

    def __init__(self, values: np.ndarray):
        self.values, self.n = values, len(values)
        self.low = values.min(axis=0)
        width = [int(x).bit_length() for x in values.max(axis=0) - self.low]
        self.column = np.repeat(np.arange(values.shape[1]), width)
        self.digit = np.array([b for w in width for b in range(w)], np.int64)
        words = -(-self.n // 64)
        packed = np.zeros((len(self.column), words * 8), np.uint8)
        for k, (c, b) in enumerate(zip(self.column, self.digit, strict=True)):
            bits = np.packbits(((values[:, c] - self.low[c]) >> b & 1).astype(np.uint8), bitorder="little")
            packed[k, : len(bits)] = bits
        maps = packed.view(np.uint64)
        self.maps = np.concatenate([maps, ~maps])  # digits of a value, then those of its complement
        every = np.zeros(words * 8, np.uint8)
        bits = np.packbits(np.ones(self.n, np.uint8), bitorder="little")
        every[: len(bits)] = bits
        self.every = every.view(np.uint64)

    def digits_of_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits of every row's inner product with ``query``, less a constant."""
        size, negative = np.abs(query)[self.column], (query < 0)[self.column]
        columns: dict[int, list[np.ndarray]] = {}
        for a in range(int(np.abs(query).max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> a & 1)
            rows, place = used + negative[used] * len(self.column), a + self.digit[used]
            for p in np.unique(place).tolist():
                columns.setdefault(p, []).append(self.maps[rows[place == p]])
        out, p = [], 0
        while columns:
            x = np.concatenate(columns.pop(p)) if p in columns else np.zeros((1, len(self.every)), np.uint64)
            carried = columns.setdefault(p + 1, []) if len(x) > 1 else []
            while len(x) > 2:  # three digits become their sum's low digit here and its high digit in the next place
                k = len(x) // 3
                a, b, c = x[:k], x[k : 2 * k], x[2 * k : 3 * k]
                either = a ^ b
                carried.append(a & b | either & c)
                x = np.concatenate([either ^ c, x[3 * k :]])
            if len(x) == 2:
                carried.append(x[:1] & x[1:])
                x = x[:1] ^ x[1:]
            out.append(x[0])
            p += 1
        return out

    def best(self, query: np.ndarray, k: int, leave_out: int | None = None) -> np.ndarray:
        """Rows with the ``k`` highest scores, earlier rows first where scores are equal; one row may be left out."""
        open_, taken = self.every.copy(), np.zeros_like(self.every)
        if leave_out is not None:
            open_[leave_out // 64] &= ~(np.uint64(1) << np.uint64(leave_out % 64))
        for digit in reversed(self.digits_of_scores(query)):
            more = taken | open_ & digit
            n = int(np.bitwise_count(more).sum())
            if n <= k:
                taken, open_ = more, open_ & ~digit
            else:
                open_ &= digit
            if n == k:
                return _rows(taken)
        taken = _rows(taken)
        return np.concatenate([taken, _rows(open_)[: k - len(taken)]])


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _index_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one partition as a block: ids and rounded vectors, in the order of the ids."""
    from pyspark import TaskContext

    ids, vectors = [], []
    for batch in batches:
        lengths = np.diff(batch.column(1).offsets.to_numpy())
        flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        values = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
        values[rows, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
        ids.append(batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False))
        vectors.append(values)
    if sum(map(len, ids)):
        width = max(v.shape[1] for v in vectors)
        values = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors])
        keys = np.concatenate(ids)
        order = np.argsort(keys, kind="stable")
        row = {"block": TaskContext.get().partitionId(), "ids": keys[order].tobytes(), "vectors": values[order].tobytes()}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def _query_groups(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            values = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
            asked = np.flatnonzero((ids % every == 0) & (ids != _NO_ID))
            for k in range(0, len(asked), QUERY_ROWS):
                own = asked[k : k + QUERY_ROWS]
                data = [[row["block"]], [k], [own.tobytes()], [ids[own].tobytes()], [values[own].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(data, (pa.int64(), pa.int32(), *[pa.binary()] * 3), strict=True)],
                    ["home", "part", "home_rows", "query_ids", "queries"],
                )


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    known, index = None, None
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            if row["block"] != known:
                known, index = row["block"], BitSlices(np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
            query_ids, homes = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["home_rows"], np.int64)
            queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
            width = min(queries.shape[1], index.values.shape[1])
            out = []
            for q, (query, home) in enumerate(zip(queries, homes, strict=True)):
                full = np.zeros(index.values.shape[1], np.int64)
                full[:width] = query[:width]
                best = index.best(full, k, home if row["home"] == known else None)
                out.append((np.full(len(best), q), ids[best], index.values[best] @ full))
            rows, found, score = map(np.concatenate, zip(*out, strict=True))
            n = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[rows]), pa.array(np.full(n, row["home"])), pa.array(homes[rows]), pa.array(found, mask=found == _NO_ID), pa.array(score)],
                ["query_id", "home", "home_row", "vec_id", "score"],
            )


def nearest_vectors(vectors: DataFrame, scale: float = 64.0, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row whose ``vec_id`` is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    components ``floor(scale * x)``; equal scores rank by the smaller id, missing
    ids last. A query row is not among its own answers, other rows with the same
    id are. ``embedding`` rows that are null or hold a null or non-finite component take no
    part; missing trailing components count as 0.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    rounded = F.transform(x, lambda v: F.floor(v * scale))
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), rounded.alias("rounded")
    )
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    index = materialised(
        rows.repartition(n_blocks).mapInArrow(_index_block, "block bigint, ids binary, vectors binary"), "vector-index"
    )
    # Several tasks share a block while there are fewer blocks than cores.
    shares = -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // n_blocks)
    queries = index.mapInArrow(
        partial(_query_groups, every=every), "home bigint, part int, home_rows binary, query_ids binary, queries binary"
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    asked = queries.withColumn("share", F.pmod(F.xxhash64("home", "part"), F.lit(shares))).withColumn("block", numbers(n_blocks))
    spread = index.withColumn("share", numbers(shares))
    found = asked.join(spread, ["block", "share"]).mapInArrow(
        partial(_search, k=k), "query_id bigint, home bigint, home_row bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id", "home", "home_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
