"""Removal of passages that an earlier document has already, by fixed-block anchors.

Every document is cut into non-overlapping blocks of words, half as long as the
shortest passage that counts, so that each repeated passage holds a whole block
of the document it repeats. The blocks are the index. Every rolling window of
that length probes it, and around each hit the match is extended to the full
length: windows there are compared across all documents at once, by a hash of
their words, so that a passage in very many documents costs each of them its own
length and no more. Documents are handled some megabytes at a time, and each such
chunk sends equal windows once, so that the task that compares them receives no
more than one entry a chunk. Touching windows join to the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.components import materialised
from rowguard.llm.exchange import bound_batches, bucket_count, buckets_of, by_owner, byte_planes, from_planes, rows_of, split_by_bucket
from rowguard.llm.hashing import Words, slices
from rowguard.llm.ragged import binary_column, span_positions, starts

CHUNK = "chunk bigint, doc_ids binary, texts binary"
PACKED = "bucket int, chunk bigint, keys binary, places binary, more binary"
PLACES = "chunk bigint, places binary"
BUCKET_BYTES = 64 << 20  # text whose windows share a bucket
_NO_ID = np.iinfo(np.int64).max


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Some documents at a time as one row, their texts compressed."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, 1, size, rows=1 << 16):
            texts = pa.RecordBatch.from_arrays([part.column(1).fill_null("").cast(pa.large_string())], ["text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(texts)
            ids = part.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids.tobytes()]), pa.array([sink.getvalue().to_pybytes()])], ["chunk", "doc_ids", "texts"]
            )
            number += 1


def _open(row: dict) -> tuple[np.ndarray, Words]:
    texts = pa.ipc.open_stream(row["texts"]).read_next_batch().column(0)
    return np.frombuffer(row["doc_ids"], np.int64), Words(texts)


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    names = ["bucket", "chunk", "keys", "places", "more"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, edges): positions ordered by hash, the first of equal ones first, and where each hash begins among them."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(hashes)])


def _equal(hashes: np.ndarray, first: np.ndarray, found: list[bytes]) -> np.ndarray:
    """Which windows have the words of one that begins at a found place."""
    places = np.concatenate([from_planes(places, np.uint32) for places in found])
    return np.isin(hashes, hashes[np.searchsorted(first, places)])


def _probes(batches: Iterator[pa.RecordBatch], block: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Every different window of ``block`` words; bits tell those that are blocks of the index and those that repeat in the chunk."""
    for row in rows_of(batches):
        _, words = _open(row)
        hashes, first = words.windows(block)
        doc = np.searchsorted(words.offsets, first, side="right") - 1
        order, edges = _groups(hashes)
        anchor, many = np.zeros((2, len(hashes)), bool)
        anchor[order[edges]] = np.logical_or.reduceat(((first - words.offsets[doc]) % block == 0)[order], edges)
        many[order[edges]] = np.diff(np.append(edges, len(hashes))) > 1
        once = np.sort(order[edges])
        hashes, first, anchor, many = hashes[once], first[once], anchor[once], many[once]
        low = hashes.astype(np.uint32)
        out = [
            (b, row["chunk"], low[at].tobytes(), byte_planes(first[at].astype(np.uint32)), np.packbits([anchor[at], many[at]], axis=1).tobytes())
            for b, at in split_by_bucket(hashes, n_buckets)
        ]
        if out:
            yield _packed(out)


def _chosen(rows: list[dict], lengths: list[int], hit: np.ndarray) -> Iterator[pa.RecordBatch]:
    edges = starts(np.array(lengths))
    for k, row in enumerate(rows):
        own = hit[edges[k] : edges[k + 1]]
        if own.any():
            places = byte_planes(from_planes(row["places"], np.uint32)[own])
            yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]]), pa.array([places])], ["chunk", "places"])


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the windows whose words are a block of the index and stand somewhere else too."""
    for rows in buckets_of(batches):
        keys = [np.frombuffer(r["keys"], np.uint32) for r in rows]
        lengths = list(map(len, keys))
        bits = [np.frombuffer(r["more"], np.uint8).reshape(2, -1) for r in rows]
        anchor, many = np.hstack([np.unpackbits(b, axis=1, count=n) for b, n in zip(bits, lengths, strict=True)]).astype(bool)
        keys = np.concatenate(keys)
        index = np.sort(keys[anchor])
        if not len(index):
            continue
        index = index[np.append(True, index[1:] != index[:-1])]
        at = np.minimum(np.searchsorted(index, keys), len(index) - 1)
        found = index[at] == keys
        often = np.bincount(at[found], minlength=len(index)) > 1
        often[at[found & many]] = True
        yield from _chosen(rows, lengths, found & often[at])


def _extended(batches: Iterator[pa.RecordBatch], block: int, length: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """The different windows of ``length`` words around the hits, with the smallest id of their documents in the chunk."""
    for row in rows_of(batches):
        ids, words = _open(row)
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        hashes, first = words.windows(block)
        hit[first[_equal(hashes, first, row["found"])]] = 1
        before = starts(hit)
        hashes, first = words.windows(length)
        near = before[first + length - block + 1] > before[first]
        hashes, first = hashes[near], first[near]
        owner = ids[np.searchsorted(words.offsets, first, side="right") - 1]
        order, edges = _groups(hashes)
        owner[order[edges]] = np.minimum.reduceat(owner[order], edges)
        once = np.sort(order[edges])
        hashes, first, owner = hashes[once], first[once], owner[once]
        out = [
            (b, row["chunk"], hashes[at].tobytes(), byte_planes(first[at].astype(np.uint32)), byte_planes(owner[at]))
            for b, at in split_by_bucket(hashes, n_buckets)
        ]
        if out:
            yield _packed(out)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the windows that a document with a smaller id than all of their chunk has too."""
    for rows in buckets_of(batches):
        keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
        lengths = list(map(len, keys))
        keys, owner = np.concatenate(keys), np.concatenate([from_planes(r["more"], np.int64) for r in rows])
        order = np.argsort(keys)
        edges = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        least = np.minimum.reduceat(owner[order], edges)
        later = np.zeros(len(keys), bool)
        later[order] = owner[order] > np.repeat(least, np.diff(np.append(edges, len(keys))))
        yield from _chosen(rows, lengths, later)


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        ids, words = _open(row)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        hashes, first = words.windows(length)
        owner = ids[np.searchsorted(words.offsets, first, side="right") - 1]
        order, edges = _groups(hashes)
        later = np.zeros(len(hashes), bool)
        least = np.minimum.reduceat(owner[order], edges)
        later[order] = owner[order] > np.repeat(least, np.diff(np.append(edges, len(hashes))))
        if row["found"]:
            later |= _equal(hashes, first, row["found"])
        change[first[later]] += 1
        change[first[later] + length] -= 1
        stays = np.cumsum(change)[:-1] == 0
        kept = np.append(0, np.cumsum(stays))[words.offsets]
        # The bytes of each kept word and the one after it, which becomes the space between words.
        begin, sizes = words.begin[stays], (words.end - words.begin)[stays] + 1
        data = np.append(words.data, np.uint8(32))[span_positions(begin, sizes)]
        ends = starts(sizes)
        data[ends[1:] - 1] = 32
        edges = ends[kept]
        some = np.diff(edges) > 0
        stay = np.ones(len(data), bool)
        stay[edges[1:][some] - 1] = False
        texts = binary_column(data[stay], edges - np.append(0, np.cumsum(some)))
        n_words = np.diff(words.offsets)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == _NO_ID), pa.array(n_words), pa.array(n_words - np.diff(kept)), texts.cast(pa.large_string()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = 50, chunk_bytes: int = 2 << 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row, without the words that an earlier document has in the same order.

    Words lie between ASCII white space. A word is removed if one of the
    windows of ``length`` words around it also stands in a document with a smaller
    ``doc_id``, whatever is removed there. What stays is joined by single
    spaces. A null text has no words. Rows without a ``doc_id`` come after all
    others, and rows with the same one don't take words from each other.
    """
    bound_batches(docs.sparkSession)
    block = (length + 1) // 2
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = materialised(rows.mapInArrow(partial(_chunks, size=chunk_bytes), CHUNK), "passages")
    n_buckets = bucket_count(docs.sparkSession, chunks.count() * chunk_bytes, BUCKET_BYTES)

    def with_places(places: DataFrame, how: str) -> DataFrame:
        return chunks.join(places.groupBy("chunk").agg(F.collect_list("places").alias("found")), "chunk", how)

    probes = chunks.mapInArrow(partial(_probes, block=block, n_buckets=n_buckets), PACKED)
    hits = materialised(by_owner(probes, n_buckets, _hits, PLACES), "passages")
    windows = with_places(hits, "inner").mapInArrow(partial(_extended, block=block, length=length, n_buckets=n_buckets), PACKED)
    later = materialised(by_owner(windows, n_buckets, _later, PLACES), "passages")
    return with_places(later, "left").mapInArrow(
        partial(_kept, length=length), "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
