"""Groups of near copies: an exact join of word-sequence sets by Jaccard similarity.

The elements of a set are put in order, those that are rare in all documents first.
Two sets that are similar enough share one of their first elements, so the index
lists sets by these alone. Where an element stands in a set limits how large a
similar set can be whose first common element it is; a list is cut into blocks that
cannot reach each other, and each block skips all others. A very common element
stands late in all its sets, so that its list falls apart. Long sets are listed by
pairs of elements, which unlike sets hardly ever share. Sets that share a block,
directly or through others, form small clusters, in which the overlaps are counted
exactly. There a set's overlaps with all members are derived from those of a highly
similar set, by the elements in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.components import components, local_components, materialised
from rowguard.llm.exchange import bound_batches, bucket_count, buckets_of, by_owner, byte_planes, free_names, from_planes, rows_of, split_by_bucket
from rowguard.llm.hashing import Words, mix, slices, span_hashes
from rowguard.llm.ragged import span_positions, starts, take
from rowguard.session import shuffles_released

CLUSTER_ROWS = 512
CLUSTER_ITEMS = 1 << 19
ONE_TASK_EDGES = 1 << 20  # 16 MB of edges
BUCKET_ITEMS = 1 << 24  # elements of sets whose lists share a bucket
_HASH_BITS = 54
_COUNTER_BITS = 20
_COUNTER_PARTS = 16
_SIZE_STEPS = 2000  # steps of a size's natural logarithm
LONG_POWER = 9  # sets of 2 ** 9 elements and more are long
_EMPTY = 0
_MARK_BITS = 26  # marks take 8 MB
_MARK_PARTS = 16
COUNTERS = "part int, counts binary"
POSTINGS = "bucket int, keys binary, nodes binary, low binary, reach binary"
EDGES = "a bigint, b bigint"
BLOCKS = "cluster bigint, place bigint, n_places bigint, nodes binary, sizes binary, items binary"


class Sets:
    """The sets of runs of ``n`` words of some texts, at most 1000 at once; sorted hashes one set after another."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts, lower=True)
        hashes, first = words.windows(n)
        doc = np.searchsorted(words.offsets, first, side="right") - 1
        short = np.flatnonzero((np.diff(words.offsets) > 0) & (np.diff(words.offsets) < n))
        whole = span_hashes(words.hashes, words.offsets[short], words.offsets[short + 1])
        doc, hashes = np.append(doc, short).astype(np.uint64), np.append(hashes, whole)
        both = np.sort(doc << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        self.offsets = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
        self.items = both & np.uint64((1 << _HASH_BITS) - 1)
        self.sizes = np.diff(self.offsets)
        sums = np.zeros(len(both) + 1, np.uint64)
        np.cumsum(mix(self.items), dtype=np.uint64, out=sums[1:])
        node = mix(sums[self.offsets[1:]] - sums[self.offsets[:-1]] + self.sizes.astype(np.uint64))
        self.nodes = np.where(self.sizes > 0, node | np.uint64(1), np.uint64(_EMPTY)).view(np.int64)


def _counter(items: np.ndarray) -> np.ndarray:
    """The counter that an element shares with others of the same leading bits."""
    return (items >> np.uint64(_HASH_BITS - _COUNTER_BITS)).astype(np.int64)


def _count_items(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How many sets hold the elements of each counter, in parts."""
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for batch in batches:
        for part in slices(batch, 0):
            counts += np.bincount(_counter(Sets(part.column(0), n).items), minlength=len(counts))
    if counts.any():
        parts = [c.tobytes() for c in np.split(counts, _COUNTER_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_COUNTER_PARTS), pa.int32()), pa.array(parts)], ["part", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = {}
    for row in rows_of(batches):
        total[row["part"]] = total.get(row["part"], 0) + np.frombuffer(row["counts"], np.int64)
    if total:
        parts = [c.tobytes() for c in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(parts)], ["part", "counts"])


def item_ranks(texts: DataFrame, n: int) -> np.ndarray:
    """A rank for each counter, rising with the number of sets that hold its elements.

    All documents are counted. The number of counters is fixed, so the ranks take
    2 MB however many documents there are. Elements that share a counter share
    its rank, which costs speed at most: any order of the elements gives right results.
    """
    parts = texts.mapInArrow(partial(_count_items, n=n), COUNTERS).repartition(_COUNTER_PARTS, "part").mapInArrow(_add_counts, COUNTERS)
    counts = np.zeros((_COUNTER_PARTS, (1 << _COUNTER_BITS) // _COUNTER_PARTS), np.int64)
    with shuffles_released(texts.sparkSession):
        found = parts.collect()
    for row in found:
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    return (np.searchsorted(np.sort(counts), counts) >> (_COUNTER_BITS - 16)).astype(np.uint16)


def _size_classes(sizes: np.ndarray, num: int, den: int, long_power: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``sizes``, number of groups) of every size class that a set belongs to.

    A class holds the sizes from one power of two to the next, and those a little
    smaller that can be similar to one of them. So any two similar sets have a
    class in common. Short sets have no groups.
    """
    power = np.frexp(sizes)[1] - 1
    next_too = np.flatnonzero((power + 1 >= long_power) & (sizes * den >= num << (power + 1)))
    at, power = np.append(np.arange(len(sizes)), next_too), np.append(power, power[next_too] + 1)
    return at, np.where(power >= long_power, ((den - num) * 5 << power) // (den * 8), 0)


def first_items(
    sets: Sets, rows: np.ndarray, ranks: np.ndarray, num: int, den: int, long_power: int = LONG_POWER
) -> tuple[np.ndarray, ...]:
    """(key, row, low, high) of the keys of each set: sets with a similarity of ``num / den`` or more share one.

    A short set's keys are its first elements. A long set has so many that unlike
    sets often share one by chance, so its keys are pairs of elements. They are
    dealt to ``g`` groups by their hashes and paired within each. ``g`` more of the
    first elements are taken, which leaves similar sets ``g + 1`` in common, two
    of them in one group.

    ``low`` is the size of the set, and ``high`` that of the largest similar set
    whose first common key this is, as logarithms: up to there at most ``g``
    other elements are common to both.
    """
    doc = np.repeat(np.arange(len(sets.sizes), dtype=np.uint64), sets.sizes)
    rank = ranks[_counter(sets.items)].astype(np.uint64)
    order = np.argsort(doc << np.uint64(_HASH_BITS) | rank << np.uint64(_HASH_BITS - 16) | sets.items >> np.uint64(16), kind="stable")
    classed, groups = _size_classes(sets.sizes[rows], num, den, long_power)
    rows = rows[classed]
    sizes = sets.sizes[rows]
    head = np.minimum(sizes + (-num * sizes) // den + 1 + groups, sizes)
    at = span_positions(sets.offsets[rows], head)
    entry = np.repeat(np.arange(len(rows)), head)
    items, place = mix(sets.items[order[at]]), at - sets.offsets[rows][entry]
    single = groups[entry] == 0
    keys, of, places = [items[single]], [entry[single]], [place[single]]
    items, entry, place = items[~single], entry[~single], place[~single]
    if len(items):
        group = starts(groups)[entry] + (items % groups[entry].astype(np.uint64)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        items, entry, place, group = items[order], entry[order], place[order], group[order]
        begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        begin = np.repeat(begin, np.diff(np.append(begin, len(group))))
        before = np.arange(len(group)) - begin
        first, second = span_positions(begin, before), np.repeat(np.arange(len(group)), before)
        keys.append(mix(items[first] + mix(items[second] + groups[entry[second]].astype(np.uint64))))
        of.append(entry[second])
        places.append(np.maximum(place[second] - groups[entry[second]], 0))
    keys, of, place = map(np.concatenate, (keys, of, places))
    size = sizes[of]
    low = np.floor(np.log(size) * _SIZE_STEPS).astype(np.int64)
    high = np.ceil(np.log(np.maximum((size - place) * ((num + den) / num) - size, 1)) * _SIZE_STEPS).astype(np.int64) + 1
    return keys, rows[of], low, np.maximum(high, 0)


def _blocks_of_lists(keys: np.ndarray, nodes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry (key, node, low, high) for each block of the lists, and the links (a, b) within blocks.

    A list is in the order of sizes. A new block begins where a set is larger than
    any before it can reach. Of a key, the lowest 16 bits are left out.
    """
    keys = keys >> np.uint64(16) << np.uint64(16)
    order = np.argsort(keys | low.astype(np.uint64))
    keys, nodes, low, high = keys[order], nodes[order], low[order], high[order]
    if not len(keys):
        return keys, nodes, low, high, nodes, nodes
    base = np.cumsum(np.append(True, keys[1:] != keys[:-1])) << 20
    reach = np.maximum.accumulate(base + high)
    edge = np.flatnonzero(np.append(True, (base + low)[1:] > reach[:-1]))
    leader = np.minimum.reduceat(nodes, edge)
    of = np.repeat(leader, np.diff(np.append(edge, len(keys))))
    other = nodes != of
    return keys[edge], leader, low[edge], np.maximum.reduceat(high, edge), *local_components(nodes[other], of[other])


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            sets = Sets(part.column(1), n)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(sets.sizes), pa.array(sets.nodes, mask=sets.nodes == _EMPTY)],
                ["doc_id", "text_key", "n_shingles", "node"],
            )


def _postings(
    batches: Iterator[pa.RecordBatch], n: int, num: int, den: int, n_buckets: int, ranks: np.ndarray, long_power: int
) -> Iterator[pa.RecordBatch]:
    """The lists of some documents, one entry for each block; links within blocks have buckets below 0."""
    kinds = (pa.int32(), *[pa.binary()] * 4)
    for some in (part for batch in batches for part in slices(batch, 0, 8 << 20, rows=1 << 16)):
        found = []
        for part in slices(some, 0):
            sets = Sets(part.column(0), n)
            _, rows = np.unique(sets.nodes, return_index=True)
            keys, owner, low, high = first_items(sets, rows[sets.sizes[rows] > 0], ranks, num, den, long_power)
            found.append((keys, sets.nodes[owner], low, high))
        if not found:
            continue
        keys, leader, low, high, a, b = _blocks_of_lists(*map(np.concatenate, zip(*found, strict=True)))
        # Keys are in order and reaches short, so both compress well byte by byte.
        short, low, reach = (keys >> np.uint64(16)).astype(np.uint32), low.astype(np.uint16), (high - low).astype(np.uint16)
        out = [(k, *(byte_planes(x[at]) for x in (short, leader, low, reach))) for k, at in split_by_bucket(keys, n_buckets)]
        out += [(-1 - k, a[at].tobytes(), b[at].tobytes(), b"", b"") for k, at in split_by_bucket(mix(a.view(np.uint64)), n_buckets)]
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "nodes", "low", "reach"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets in the same block of a list."""
    for rows in buckets_of(batches):
        if rows[0]["bucket"] < 0:
            a, b = (np.concatenate([np.frombuffer(r[name], np.int64) for r in rows]) for name in ("keys", "nodes"))
        else:
            whole = lambda name, kind: np.concatenate([from_planes(r[name], kind) for r in rows])
            keys = whole("keys", np.uint32).astype(np.uint64) << np.uint64(16)
            low, reach = (whole(name, np.uint16).astype(np.int64) for name in ("low", "reach"))
            *_, a, b = _blocks_of_lists(keys, whole("nodes", np.int64), low, low + reach)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _mark(nodes: np.ndarray) -> np.ndarray:
    """The mark that a set shares with others of the same leading bits."""
    return (nodes.view(np.uint64) >> np.uint64(64 - _MARK_BITS)).astype(np.int64)


def _set_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size, found = (1 << _MARK_BITS) // _MARK_PARTS, {}
    for batch in batches:
        part, at = np.divmod(_mark(batch.column(0).to_numpy()), size)
        for k in np.unique(part).tolist():
            found.setdefault(k, np.zeros(size, bool))[at[part == k]] = True
    if found:
        marks = [np.packbits(m).tobytes() for m in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(marks)], ["part", "counts"])


def marks_of(nodes: DataFrame) -> np.ndarray:
    """One bit for each mark, set if one of ``nodes`` has it; of fixed size, however many there are.

    Texts whose set has no mark need not be sent anywhere. A text may have
    the mark of another, so a join still has to follow.
    """
    dealt = nodes.repartition(_MARK_PARTS, F.shiftrightunsigned("node", 60))
    with shuffles_released(nodes.sparkSession):
        parts = dealt.mapInArrow(_set_marks, COUNTERS).collect()
    marks = np.zeros((_MARK_PARTS, (1 << _MARK_BITS) // _MARK_PARTS // 8), np.uint8)
    for row in parts:
        marks[row["part"]] |= np.frombuffer(row["counts"], np.uint8)
    return marks.ravel()


def _nodes_with_text(batches: Iterator[pa.RecordBatch], n: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each distinct set of a batch that has one of ``marks``, with one of its texts."""
    for batch in batches:
        for part in slices(batch, 0):
            nodes = Sets(part.column(0), n).nodes
            rows = np.unique(nodes, return_index=True)[1]
            at = _mark(nodes[rows])
            rows = rows[(nodes[rows] != _EMPTY) & (marks[at >> 3] >> (7 - (at & 7)) & 1 > 0)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), part.column(0).take(pa.array(rows))], ["node", "text"])


def _cluster_blocks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cluster and place, joined to one row per place with the sets of its members."""
    kinds = [pa.int64()] * 3 + [pa.binary()] * 3
    names = ["cluster", "place", "n_places", "nodes", "sizes", "items"]
    known, held = None, []

    def flush() -> list:
        return [*([x] for x in known), *([b"".join(x[k] for x in held)] for k in range(3))]

    for batch in batches:
        for part in slices(batch, 4):
            sets = Sets(part.column(4), n)
            columns = [part.column(k).to_pylist() for k in range(3)]
            for k, key in enumerate(zip(*columns, strict=True)):
                if key != known:
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(flush(), kinds, strict=True)], names)
                    known, held = key, []
                items = sets.items[sets.offsets[k] : sets.offsets[k + 1]]
                held.append((sets.nodes[k : k + 1].tobytes(), sets.sizes[k : k + 1].tobytes(), items.tobytes()))
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(flush(), kinds, strict=True)], names)


class Cluster:
    """Sets of one place of a cluster, and for every element the list of the sets that hold it."""

    def __init__(self, row: dict):
        self.nodes = np.frombuffer(row["nodes"], np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.items, self.offsets = np.frombuffer(row["items"], np.uint64), starts(self.sizes)
        order = np.argsort(self.items)
        self.keys, self.holders = self.items[order], np.repeat(np.arange(len(self.nodes)), self.sizes)[order]

    def sets(self) -> list[np.ndarray]:
        return np.split(self.items, self.offsets[1:-1])

    def _holding(self, items: np.ndarray) -> np.ndarray:
        """How many of ``items`` each member holds."""
        low, high = np.searchsorted(self.keys, items, "left"), np.searchsorted(self.keys, items, "right")
        return np.bincount(self.holders[span_positions(low, high - low)], minlength=len(self.nodes))

    def links(self, nodes: np.ndarray, sets: list[np.ndarray], num: int, den: int) -> tuple[np.ndarray, np.ndarray]:
        """(a, b) for each of ``sets`` and the members that are similar to it.

        Elements are hashes in rising order, so similar sets mostly begin with the
        same one. Taken in that order, a set follows one like it, and its overlaps
        are those of the set before, corrected by the elements in which they differ.
        """
        a, b = [self.nodes[:0]], [self.nodes[:0]]
        last, overlap = self.items[:0], np.zeros(len(self.nodes), np.int64)
        for k in np.argsort([own[0] for own in sets], kind="stable").tolist():
            own = sets[k]
            changed = np.setxor1d(own, last, True)
            if len(changed) < len(own):
                added = own[np.minimum(np.searchsorted(own, changed), len(own) - 1)] == changed
                overlap = overlap + self._holding(changed[added]) - self._holding(changed[~added])
            else:
                overlap = self._holding(own)
            last = own
            similar = np.flatnonzero(den * overlap >= num * (len(own) + self.sizes - overlap))
            a.append(np.full(len(similar), nodes[k]))
            b.append(self.nodes[similar])
        return np.concatenate(a), np.concatenate(b)


def _links_inside(batches: Iterator[pa.RecordBatch], num: int, den: int) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        own = Cluster(row)
        a, b = own.links(own.nodes, own.sets(), num, den)
        a, b = local_components(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks without the members that ``wanted`` doesn't list."""
    for row in rows_of(batches):
        nodes, sizes = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["sizes"], np.int64)
        at = np.flatnonzero(np.isin(nodes, row["wanted"]))
        items, _ = take(np.frombuffer(row["items"], np.uint64), starts(sizes), at)
        data = [row["cluster"], row["place"], row["n_places"], nodes[at].tobytes(), sizes[at].tobytes(), items.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in data], ["cluster", "place", "n_places", "nodes", "sizes", "items"])


def _links_to_pivots(batches: Iterator[pa.RecordBatch], num: int, den: int) -> Iterator[pa.RecordBatch]:
    """Links between a block and the pivots sent to it, which follow it."""
    own, key = None, None
    for row in rows_of(batches):
        if not row["is_pivot"]:
            own, key = Cluster(row), (row["cluster"], row["place"])
        elif key == (row["cluster"], row["place"]):
            nodes, edges = np.frombuffer(row["nodes"], np.int64), starts(np.frombuffer(row["sizes"], np.int64))
            items = np.frombuffer(row["items"], np.uint64)
            a, b = own.links(nodes, [items[edges[k] : edges[k + 1]] for k in range(len(nodes))], num, den)
            a, b = local_components(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _links_across(blocks: DataFrame, members: DataFrame, links: DataFrame, num: int, den: int) -> DataFrame:
    """The components of ``links`` and of those between different places of large clusters.

    In each round some members of a cluster are compared with all of it: at first
    any, which links most near copies at once, then those outside its largest
    group. It is done when all members left are in one group, whose links with
    the others are known by then. No member is left out, however many there are.
    The chosen members go to every place of their cluster, so that a large
    cluster is worked on by as many tasks as it has places.
    """
    large = blocks.where("n_places > 1")
    done = None
    at_once = 256
    while True:
        groups = components(links, ONE_TASK_EDGES)
        state = members.join(groups, "node", "left").select("cluster", "place", "node", F.coalesce("component", "node").alias("group"))
        if done is not None:
            state = state.join(done, "node", "left_anti")
        sizes = state.groupBy("cluster", "group").count()
        largest = sizes.groupBy("cluster").agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
        open_ = sizes.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_groups")).where("n_groups > 1")
        turn = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("node")))
        next_ = materialised(
            state.join(largest, "cluster")
            .join(open_, "cluster")
            .where(F.lit(done is None) | (F.col("group") != F.col("largest")))
            .withColumn("turn", turn)
            .where(F.col("turn") <= at_once)
            .select("cluster", "place", "node"),
            "near-copies",
        )
        if next_.isEmpty():
            return groups
        wanted = next_.groupBy("cluster", "place").agg(F.collect_list("node").alias("wanted"))
        pivots = large.join(wanted, ["cluster", "place"]).mapInArrow(_pick, BLOCKS)
        everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_places") - 1))
        found = (
            large.withColumn("is_pivot", F.lit(False))
            .unionByName(pivots.withColumn("place", everywhere).withColumn("is_pivot", F.lit(True)))
            .repartition("cluster", "place")
            .sortWithinPartitions("cluster", "place", "is_pivot")
            .mapInArrow(partial(_links_to_pivots, num=num, den=den), EDGES)
        )
        links = materialised(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found), "near-copies")
        done = next_.select("node") if done is None else done.unionByName(next_.select("node"))
        at_once *= 4


def _grouped(docs: DataFrame, n_words: int, num: int, den: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component) of every row; rows without a set have no component."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bound_batches(docs.sparkSession)
    sized = materialised(
        rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            partial(_describe, n=n_words), "doc_id bigint, text_key bigint, n_shingles bigint, node bigint"
        ),
        "near-copies",
    )
    n_buckets = bucket_count(docs.sparkSession, sized.agg(F.sum("n_shingles")).first()[0] or 0, BUCKET_ITEMS)
    ranks = item_ranks(rows.select("text"), n_words)
    postings = rows.select("text").mapInArrow(
        partial(_postings, n=n_words, num=num, den=den, n_buckets=n_buckets, ranks=ranks, long_power=LONG_POWER), POSTINGS
    )
    clusters = materialised(components(by_owner(postings, n_buckets, _candidates, EDGES), ONE_TASK_EDGES), "near-copies")
    clusters = clusters.join(sized.groupBy("node").agg(F.first("n_shingles").alias("size")), "node")
    places = F.ceil(F.greatest(F.count(F.lit(1)) / CLUSTER_ROWS, F.sum("size") / CLUSTER_ITEMS))
    members = materialised(
        clusters.join(clusters.groupBy("component").agg(places.alias("n_places")), "component").select(
            F.col("component").alias("cluster"), F.pmod(F.xxhash64("node"), F.col("n_places")).alias("place"), "n_places", "node"
        ),
        "near-copies",
    )
    marks = marks_of(members.select("node"))
    texts = rows.select("text").mapInArrow(partial(_nodes_with_text, n=n_words, marks=marks), "node bigint, text string").dropDuplicates(["node"])
    blocks = materialised(
        members.join(texts, "node")
        .select("cluster", "place", "n_places", "node", "text")
        .repartition("cluster", "place")
        .sortWithinPartitions("cluster", "place")
        .mapInArrow(partial(_cluster_blocks, n=n_words), BLOCKS),
        "near-copies",
    )
    inside = materialised(blocks.mapInArrow(partial(_links_inside, num=num, den=den), EDGES), "near-copies")
    groups = _links_across(blocks, members.where("n_places > 1").select("cluster", "place", "node"), inside, num, den)
    return materialised(
        sized.join(groups, "node", "left").select(
            "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component")
        ),
        "near-copies",
    )


def near_copies(docs: DataFrame, n_words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: documents linked by similarity, directly or through others.

    A document's set holds its distinct runs of ``n_words`` words, A-Z in
    lower case, or all its words as one run if it has fewer. Two documents are
    linked if the Jaccard similarity of their sets is ``num / den`` or more.
    ``component_id`` is the smallest ``doc_id`` of all documents reachable by links.
    A null or blank text has an empty set and is linked with nothing. Documents
    with equal sets count as one while links are sought, so copies cost nothing.
    """
    grouped = _grouped(docs, n_words, num, den)
    least = materialised(grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least")), "near-copies")
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, n_words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents the one with the smallest ``doc_id`` stays.

    Rows without a word all stay. Of rows with the same id and text one does, any
    of them if they differ in other columns.
    """
    grouped = _grouped(docs, n_words, num, den)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    stays = (
        grouped.where("component is not null").groupBy("component").agg(first).select("first.doc_id", "first.text_key")
        .unionByName(grouped.where("component is null").select("doc_id", "text_key"))
        .distinct()
    )
    names = free_names(docs, "near_doc_id", "near_text_key")
    own = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64(F.col("text").cast("string"))]
    return (
        docs.withColumns(dict(zip(names, own, strict=True)))
        .join(stays.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text_key").toDF(*names), names, "left_semi")
        .dropDuplicates(names)
        .drop(*names)
    )
