"""Mixing documents so that each source fills its share of the words, by pivotal dependent rounding.

A source that should fill more or fewer words than it has repeats each of its
documents a fractional number of times. The whole part is taken as it is. For
the fractions, documents are put in small random groups, in which two at a time
pass words between each other, at random and fairly, until one is settled as
taken or left. What a group has left over, one document that is still
fractional, meets those of other groups on the next level of a tree. The last one
of a source is rounded to the nearer side, so a source ends within half a
document of its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.components import materialised
from rowguard.llm.exchange import free_names

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, n_docs, target): words that each source has and should fill.

    Sources in the order of their names, null last, take ``weights`` in turn
    and share all words by them. No target exceeds ``most`` times the source's
    words; the others share the rest, so that targets lie on one water level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    ranked = Window.orderBy(limit / F.col("weight"), "turn")
    before, after = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        totals.withColumn("turn", turn)
        .withColumn("weight", weight)
        .withColumn("level", level)
        # The first source whose limit lies above the level is the first that isn't held back.
        .withColumn("level", F.min(F.when(limit / F.col("weight") > F.col("level"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", "n_docs", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))).alias("target"))
    )


def _settle_two(state: Column, other: Column, seed: int) -> Column:
    """One fair exchange of words between the open document of ``state`` and ``other``.

    A document that holds ``words`` of its ``size`` is taken in the end with
    probability words / size. Either the open one gains what it can, or it gives
    what it can, with odds that keep every expectation; one of the two is then
    full or empty.
    """
    own = state["open"]
    gain = F.least(own["size"] - own["words"], other["words"])
    give = F.least(own["words"], other["size"] - other["words"])
    chance = F.shiftrightunsigned(F.xxhash64(own["row_key"], other["row_key"], F.lit(seed)), 11) / F.lit(float(1 << 53))
    gains = chance * (gain + give) < give
    own_settles = F.when(gains, own["size"] - own["words"] <= other["words"]).otherwise(
        own["words"] <= other["size"] - other["words"]
    )
    taken = gains == own_settles
    settled, rest = F.when(own_settles, own).otherwise(other), F.when(own_settles, other).otherwise(own)
    left = own["words"] + other["words"] - F.when(taken, settled["size"]).otherwise(0)
    return F.struct(
        rest.withField("words", left.cast("double")).alias("open"),
        F.concat(state["settled"], F.array(settled.withField("words", F.when(taken, settled["size"]).otherwise(0).cast("double")))).alias("settled"),
    )


def _settle_groups(units: DataFrame, seed: int) -> DataFrame:
    """(source, place, open, settled) for each group of ``units``: all but one document are settled."""
    members = F.array_sort(F.collect_list("unit"))
    start = F.struct(F.col("members")[0].alias("open"), F.slice("members", 1, 0).alias("settled"))
    folded = F.aggregate(F.slice("members", 2, F.size("members")), start, lambda state, other: _settle_two(state, other, seed))
    return (
        units.groupBy("source", "place").agg(members.alias("members")).select("source", "place", folded.alias("folded")).select("source", "place", "folded.*")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` with how often the mix takes it.

    Columns: doc_id, size (words of ``text``, null counting as none), source,
    source_size, target, copies, and ``row_key``, a hash of doc_id and text. A
    document without words is taken once in a source that keeps its size or
    grows, else never. The same rows and ``seed`` give the same mix, whatever
    their order. No document is taken more than ``most`` times.
    """
    text = F.col("text").cast("string")
    sizes = materialised(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64("doc_id", text).alias("row_key"),
        ),
        "mix",
    )
    targets = materialised(source_targets(sizes, weights, most), "mix").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "row_key", "n_docs", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    is_open = (F.col("size") > 0) & (F.col("part") > 0)
    outcomes = [units.where(~is_open).select("doc_id", "source", "size", "row_key", F.col("whole").alias("copies"))]
    groups = F.ceil(F.col("n_docs") / GROUP)
    unit = F.struct(F.xxhash64("row_key", F.lit(seed)).alias("turn"), "row_key", "doc_id", F.col("size").cast("double").alias("size"), (F.col("part") * F.col("size")).alias("words"), "whole")
    level = units.where(is_open).select("source", F.pmod(F.xxhash64(F.lit(seed), "row_key"), groups).alias("place"), unit.alias("unit"))
    most_groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP)
    height = 0
    while True:
        height += 1
        level = materialised(_settle_groups(level, seed + height), "mix")
        outcomes.append(level.select("source", F.explode("settled").alias("unit")))
        if most_groups <= 1:
            break
        most_groups = -(-most_groups // GROUP)
        level = level.select("source", F.floor(F.col("place") / GROUP).alias("place"), F.col("open").alias("unit"))
    last = 2 * F.col("open.words") >= F.col("open.size")
    outcomes.append(level.select("source", F.col("open").withField("words", F.when(last, F.col("open.size")).otherwise(0.0)).alias("unit")))
    settled = [
        x.select("unit.doc_id", "source", F.col("unit.size").cast("bigint").alias("size"), "unit.row_key", (F.col("unit.whole") + (F.col("unit.words") > 0).cast("int")).alias("copies"))
        for x in outcomes[1:]
    ]
    return reduce(DataFrame.unionByName, [outcomes[0], *settled]).join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source", "source_size", "target", F.col("copies").cast("bigint").alias("copies"), "row_key"
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it.

    Rows with the same id and text are taken together as often as all of them are;
    if they differ in other columns, any one of them stands for all.
    """
    row_key, taken = free_names(docs, "row_key_taken", "copies_taken")
    copies = mix_sources(docs, **options).groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    key = F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))
    return (
        docs.dropDuplicates(["doc_id", "text"])
        .withColumn(row_key, key)
        .join(copies.toDF(row_key, taken), row_key)
        .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
