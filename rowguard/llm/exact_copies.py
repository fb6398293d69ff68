"""Groups of documents with the same text, through an extendible-hash index on shared files.

The index keeps one entry for each distinct text, found by the leading bits of
its hash key. Its directory starts with one bucket for all keys and doubles
while a bucket would hold more entries than it should: each doubling looks at
one more bit and splits the overfull buckets. Each bucket, a range of keys, is
written by the one task that owns it. Texts with the same key are compared byte for
byte and chained one after another under it. The directory is stored beside the
buckets; a lookup goes through it to the files of the one bucket that can hold a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.llm.exchange import free_names
from rowguard.session import new_state_dir

COUNTED_BITS = 16
ENTRIES = "key bigint, text_sha256 string, keep_id bigint, group_size bigint, chain int, bucket int"


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "key", F.xxhash64("text")
    )


def _prefix(key: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def _bucket(key: Column, depth: int, slots: list[int]) -> Column:
    """The bucket that a directory gives for a key."""
    return F.split(F.lit(",".join(map(str, slots))), ",").cast("array<int>")[_prefix(key, depth).cast("int")]


def directory(counts: dict[int, int], capacity: int, bits: int = COUNTED_BITS) -> tuple[int, list[int]]:
    """(depth, bucket of each prefix of that many bits) for the number of keys under each prefix of ``bits`` bits.

    The directory doubles while a bucket holds over ``capacity`` keys; only
    overfull buckets split, so the others are shared by several prefixes.
    """
    buckets = {(0, 0): dict(counts)}  # (depth, prefix): keys under each counted prefix
    depth = 0
    while depth < bits:
        full = [b for b, held in buckets.items() if b[0] == depth and sum(held.values()) > capacity]
        if not full:
            break
        depth += 1
        for at, prefix in full:
            held = buckets.pop((at, prefix))
            for half in (2 * prefix, 2 * prefix + 1):
                shift = bits - depth
                buckets[depth, half] = {k: n for k, n in held.items() if k >> shift == half}
    slots = [0] * (1 << depth)
    for number, (at, prefix) in enumerate(sorted(buckets, key=lambda b: b[1] << (bits - b[0]))):
        width = 1 << (depth - at)
        slots[prefix * width : (prefix + 1) * width] = [number] * width
    return depth, slots


def write_index(docs: DataFrame, folder: str, bucket_keys: int = 1_000_000) -> None:
    """Write the index of all distinct texts to a new ``folder``: an entry for each with the group's size and largest id.

    The driver handles a count for each of 65,536 key ranges, and for narrower
    ones only once these hold over ``bucket_keys`` keys. Copies are counted where
    they are read, so a text with very many of them reaches its owner as one row
    from each task.
    """
    keyed, bits = _keyed(docs), COUNTED_BITS
    while True:
        prefix = _prefix(F.col("key"), bits).alias("prefix")
        counts = {r.prefix: r["count"] for r in keyed.select("key").distinct().groupBy(prefix).count().collect()}
        if max(counts.values(), default=0) <= bucket_keys:
            break
        bits += 2
    depth, slots = directory(counts, bucket_keys, bits)
    docs.sparkSession.createDataFrame([(depth, slots)], "depth int, slots array<int>").coalesce(1).write.parquet(f"{folder}/directory")
    entries = (
        keyed.groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(_bucket(F.col("key"), depth, slots).alias("bucket"), "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    (
        entries.repartition("bucket")
        .withColumn("chain", chain)
        .sortWithinPartitions("bucket", "key", "chain")
        .write.partitionBy("bucket").parquet(f"{folder}/buckets")
    )


def open_index(spark: SparkSession, folder: str, key: Column) -> tuple[DataFrame, Column]:
    """The entries of an index, and the bucket in which ``key`` is to be looked up."""
    found = spark.read.parquet(f"{folder}/directory").first()
    return spark.read.schema(ENTRIES).parquet(f"{folder}/buckets"), _bucket(key, found.depth, found.slots)


def find_copies(docs: DataFrame, folder: str) -> DataFrame:
    """One row per row of ``docs`` with its group, looked up in the index at ``folder``."""
    index, bucket = open_index(docs.sparkSession, folder, F.col("key"))
    found = (
        _keyed(docs)
        .select("doc_id", bucket.alias("bucket"), "key", F.sha2("text", 256).alias("text_sha256"))
        .join(index, ["bucket", "key", "text_sha256"])
    )
    # Repeated rows share a doc_id; one of them stays.
    first = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("key")) == 1
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & first).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` by their whole text; the row with the largest ``doc_id`` of a group is ``kept``.

    A null text counts as empty. Of repeated rows with that ``doc_id`` one is
    kept; a row without one is kept only if no row of its group has one. The
    index is written to the cluster's shared folder.
    """
    folder = new_state_dir(spark, "text-index")
    write_index(docs, folder)
    return find_copies(docs, folder)


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns.

    Of rows that share the kept id and text but differ in other columns, any one stays.
    """
    folder = new_state_dir(spark, "text-index")
    write_index(docs, folder)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    index, bucket = open_index(spark, folder, F.xxhash64(text))
    key = [bucket, F.xxhash64(text), F.sha2(text, 256), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))]
    names = free_names(docs, "copies_bucket", "copies_key", "copies_sha256", "copies_doc_id")
    stays = index.select("bucket", "key", "text_sha256", F.coalesce(F.col("keep_id").cast("string"), F.lit("")))
    # Rows are dealt out by id too, so very many copies of a text don't meet in one task.
    return (
        docs.withColumns(dict(zip(names, key, strict=True)))
        .join(stays.toDF(*names), names, "left_semi")
        .dropDuplicates(names)
        .drop(*names)
    )
