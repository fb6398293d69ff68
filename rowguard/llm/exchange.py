"""Hash keys with what they belong to, packed by bucket so that very many of them shuffle as few rows.

A task sends its keys as one row per bucket; the task that owns a bucket sees
all equal keys together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def byte_planes(values: np.ndarray) -> bytes:
    """Integers as all their first bytes, then all their second ones and so on, which compresses well where they rise slowly."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    """What :func:`byte_planes` packed."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def split_by_bucket(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions of its keys in rising order) for every bucket with keys; the leading bits choose it."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.uint16 if n_buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, order[edges[b] : edges[b + 1]]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of some batches, converted one at a time because each may be large."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Send long texts and packed rows to Python workers some megabytes at a time, unless the session says how many."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.sparkContext.getConf().contains(name):
        spark.conf.set(name, size)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """These column names, each lengthened until ``df`` has no column of that name."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def bucket_count(spark: SparkSession, size: int, each: int) -> int:
    """Enough buckets for none to get much over ``each`` of ``size``, and no fewer than the session deals out shuffled rows to."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // each))


def buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one bucket at a time, from rows in the order of their buckets."""
    for _, rows in groupby(rows_of(batches), itemgetter("bucket")):
        yield list(rows)


def by_owner(
    packed: DataFrame, n_buckets: int, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``run`` to the rows of each partition after dealing them out by ``bucket``, one bucket after another."""
    return packed.repartition(n_buckets, F.col("bucket")).sortWithinPartitions("bucket").mapInArrow(run, schema)
