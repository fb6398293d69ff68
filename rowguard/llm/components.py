"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.session import new_state_dir, shuffles_released


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that later steps don't compute it again."""
    folder = new_state_dir(df.sparkSession, purpose)
    with shuffles_released(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node connected with it) of all nodes but the smallest ones."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for at in (a, b, label[a], label[b]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _whole_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.zeros((2, 0), np.int64), *([c.to_numpy() for c in batch.columns] for batch in batches)]
    columns = local_components(*np.concatenate(edges, axis=1))
    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["a", "b"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _with_smallest(edges: DataFrame) -> DataFrame:
    """(node, component) from edges that all lead to the smallest node of a component."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def components(edges: DataFrame, in_one_task: int = 0) -> DataFrame:
    """(node, component) of every node with an edge to another; a component is named by its smallest node.

    ``edges`` has columns ``a`` and ``b``. Large and small stars alternate, each
    round written to the shared folder, until every node hangs on the smallest
    of its component; the number of rounds grows with the logarithm of the
    nodes. A node with very many edges is aggregated where the edges are read.
    A graph with no more than ``in_one_task`` edges, counted first, is worked out by
    a single task instead, which saves the rounds; its nodes must be bigint.
    """
    edges = materialised(edges.where("a != b").select("a", "b").distinct(), "components")
    if in_one_task and edges.count() <= in_one_task:
        return _with_smallest(materialised(edges.coalesce(1).mapInArrow(_whole_graph, "a bigint, b bigint"), "components"))
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if new == state or not new[0]:
            return _with_smallest(edges)
        state = new
        edges = materialised(_small_star(_large_star(edges)), "components")
