"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted in rounds over all vectors. The nearest entry is found by
Orchard's search: every entry has a list of all entries by their distance from it.
A search walks the list of the best entry so far and jumps to the list of a better
one when it meets it. Entries seen before are passed over, and once the next entry
is more than twice as far from the best one as the vector is, none can be nearer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rowguard.llm.components import materialised
from rowguard.llm.ragged import span_positions

_MOST = (1 << 63) - 1
SUMS = "part int, entry int, place int, total bigint, uses bigint"


class Codebook:
    """The entries of one part position, with every entry's neighbours by distance.

    All numbers are integers and distances are squared, so results are exact.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of the nearest entry to each point; equally near ones rank by number.

        All points take their steps together; those whose search is over drop out.
        """
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        step = np.zeros(len(points), np.int64)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        open_ = np.arange(len(points))
        while len(open_):
            open_ = open_[step[open_] < len(self.entries)]
            # The nearest entry is at most twice as far from the best one so far as the point is.
            open_ = open_[self.gaps[best[open_], step[open_]] <= 4 * distance[open_]]
            entry = self.neighbours[best[open_], step[open_]]
            step[open_] += 1
            new = ~seen[open_, entry]
            point, entry = open_[new], entry[new]
            seen[point, entry] = True
            found = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[point]) | (found == distance[point]) & (entry < best[point])
            point = point[better]
            best[point], distance[point], step[point] = entry[better], found[better], 0
        return best, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of integers as one matrix; missing trailing numbers are 0."""
    lengths = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    out = np.zeros(len(lists) * width, np.int64)
    out[span_positions(np.arange(len(lists)) * width, lengths)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(-1, width)


def _add_up(batches: Iterator[pa.RecordBatch], books: Sequence[Codebook]) -> Iterator[pa.RecordBatch]:
    """For every entry of every codebook the number and the sum of the parts nearest to it."""
    entries, width = books[0].entries.shape
    total = np.zeros((len(books), entries, width), np.int64)
    uses = np.zeros((len(books), entries), np.int64)
    for batch in batches:
        values = _matrix(batch.column(0), width * len(books))
        for p, book in enumerate(books):
            points = values[:, p * width : (p + 1) * width]
            entry, _ = book.nearest(points)
            np.add.at(total[p], entry, points)
            uses[p] += np.bincount(entry, minlength=entries)
    part, entry, place = np.indices(total.shape).reshape(3, -1).astype(np.int32)
    columns = [part, entry, place, total.ravel(), np.repeat(uses.ravel(), width)]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "place", "total", "uses"])


def _encode(batches: Iterator[pa.RecordBatch], books: Sequence[Codebook]) -> Iterator[pa.RecordBatch]:
    width = books[0].entries.shape[1]
    for batch in batches:
        values = _matrix(batch.column(2), width * len(books))
        found = [book.nearest(values[:, p * width : (p + 1) * width]) for p, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
        fixed = pa.Array.from_buffers(pa.binary(len(books)), len(codes), [None, pa.py_buffer(codes.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), fixed.cast(pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"]
        )


def fit_codebooks(rows: DataFrame, width: int, n_parts: int, n_entries: int, rounds: int) -> list[Codebook]:
    """A codebook for each part position of the integer vectors in ``rows`` (vec_id, rounded).

    The driver holds the codebooks alone, and gets one sum for each of their components in a round.
    """
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "rounded").limit(n_entries).select("rounded").collect()
    entries = np.zeros((len(first), n_parts * width), np.int64)
    for k, row in enumerate(first):
        entries[k, : len(row.rounded)] = row.rounded
    entries = entries.reshape(len(first), n_parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = rows.select("rounded").mapInArrow(partial(_add_up, books=[Codebook(e) for e in entries]), SUMS)
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("uses").alias("uses"))
        new = entries.copy()
        for r in sums.where("uses > 0").collect():
            new[r.part, r.entry, r.place] = r.total // r.uses
        if (new == entries).all():
            break
        entries = new
    return [Codebook(e) for e in entries]


def compress_vectors(
    vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: float = 4096.0
) -> tuple[DataFrame, list[Codebook]]:
    """(vec_id, label, code, error) of every usable row, and the codebooks that the codes refer to.

    Components become integers, ``floor(scale * x)``, and vectors are cut into
    ``n_parts`` equal parts. A codebook starts as the parts of the ``n_entries``
    vectors with the smallest ids, 256 at most. In each round every entry becomes
    the mean of the parts nearest to it, rounded down; an entry without any stays.
    ``code`` holds one byte a part, and ``error`` is the sum of squared distances.

    Rows whose ``embedding`` is null, empty or holds a null or non-finite component
    take no part. Shorter vectors count as if they went on with zeros, as do all if
    their length is no multiple of ``n_parts``. Integers are held within a range in
    which no distance overflows, 2 ** 26 for 64 components. Missing ids rank last,
    equal ones by their vectors. Without a column ``label`` all labels are null;
    other columns are left out. Without usable rows there are no codebooks.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    vectors = vectors.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0))
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // n_parts)
    most = 1 << ((60 - (width * n_parts).bit_length()) // 2)
    whole = lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(most))), F.lit(-float(most))))
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    rows = materialised(
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), label.alias("label"), F.transform(x, whole).alias("rounded")),
        "vector-codes",
    )
    schema = StructType([*rows.schema.fields[:2], StructField("code", BinaryType()), StructField("error", LongType())])
    if not longest:
        return rows.sparkSession.createDataFrame([], schema), []
    books = fit_codebooks(rows, width, n_parts, n_entries, rounds)
    return materialised(rows.mapInArrow(partial(_encode, books=books), schema), "vector-codes"), books


def decode_vectors(codes: np.ndarray, books: Sequence[Codebook], scale: float = 4096.0) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([book.entries[codes[:, p]] for p, book in enumerate(books)], axis=1) / scale


def with_label_total(coded: DataFrame, hot_share: int = 1000) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with an equal label; null labels are equal.

    A label of one row in ``hot_share`` or more may be too much for one task. There
    are at most ``hot_share`` of these, so their totals go to every task; only
    the rows of other labels are shuffled to meet theirs.
    """
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(_MOST)).cast("bigint").alias("label_error")
    totals = coded.groupBy("label").agg(total, F.count(F.lit(1)).alias("n_rows"))
    least = F.broadcast(coded.agg((F.count(F.lit(1)) / hot_share).alias("least")))
    totals = materialised(totals.crossJoin(least).withColumnRenamed("label", "of_label"), "vector-codes")
    hot, others = totals.where("n_rows >= least"), totals.where("n_rows < least")
    met = coded.join(F.broadcast(hot), F.col("label").eqNullSafe(F.col("of_label")), "left")
    columns = [*coded.columns, "label_error"]
    cold = met.where("label_error is null").select(*coded.columns).join(others, F.col("label").eqNullSafe(F.col("of_label")))
    return met.where("label_error is not null").select(*columns).unionByName(cold.select(*columns))
