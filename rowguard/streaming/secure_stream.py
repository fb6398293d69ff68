"""Protected tables read as streams.

The user's policies are read once when the query starts and compiled into a
stateless filter, so each arriving row is emitted at most once and never
withdrawn. Sinks write through checkpoints in the shared folder: a query
stopped at any point and started again with the same checkpoint resumes
without losing or repeating rows.

Daily totals de-duplicate re-delivered entries with streaming state keyed by
entry_id (no watermark, because a copy may arrive arbitrarily late and must
never count twice); the state store is RocksDB so the set of seen ids can
outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from rowguard.operators import access as X
from rowguard.plans.warehouse import BI_READER, LEDGER, Warehouse
from rowguard.session import new_state_dir
from rowguard.sources.store import SnapshotTable, is_file
from rowguard.sources.tables import table_path

TOTALS = StructType(
    [
        StructField("day", DateType()),
        StructField("business_unit", StringType()),
        StructField("entries", LongType()),
        StructField("total_amount", DoubleType()),
    ]
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ledger_stream(spark: SparkSession, base_dir: str, location: str, files_per_trigger: int | None = None) -> DataFrame:
    """The protected table's files read as a stream in arrival order.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder is streamed from the folder.
    """
    path = table_path(base_dir, location)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def secure_stream(stream: DataFrame, static_like: DataFrame, catalog: DataFrame, table, user: str) -> DataFrame:
    """A stream filtered by the user's policies, fixed at start."""
    return stream.where(X.filter_for_user(static_like, catalog, table, user))


def run_secure_read(
    spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, user: str = BI_READER, table=LEDGER
) -> None:
    """Deliver the user's permitted rows to Parquet files under ``out_dir`` until caught up."""
    w = Warehouse(spark, base_dir)
    loc = w.location(table)
    static = w.require(table)
    stream = secure_stream(ledger_stream(spark, base_dir, loc), static, w.catalog(), table, user)
    q = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streaming_secure_read(spark: SparkSession, base_dir: str, user: str = BI_READER) -> DataFrame:
    """The rows a streaming secure read delivers once the whole table has arrived."""
    root = new_state_dir(spark, "stream_read")
    run_secure_read(spark, base_dir, f"{root}/out", f"{root}/checkpoint", user)
    static = Warehouse(spark, base_dir).require(LEDGER)
    return spark.read.schema(static.schema).parquet(f"{root}/out")


def daily_totals_query(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Per (day, business_unit): distinct entries and the sum of their amounts.

    By default every entry_id ever seen is kept in state, so a copy arriving
    arbitrarily late never counts twice. With ``redelivery_horizon`` (for
    example ``"30 days"``), copies are assumed to arrive within that time of
    the first delivery (by ``ingested_at``) and the de-duplication state is
    bounded by it.
    """
    if redelivery_horizon:
        unique = stream.withWatermark("ingested_at", redelivery_horizon).dropDuplicatesWithinWatermark(["entry_id"])
    else:
        unique = stream.dropDuplicates(["entry_id"])
    return unique.groupBy(F.to_date("booked_at").alias("day"), "business_unit").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount")
    )


def run_daily_totals(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    checkpoint: str,
    user: str = BI_READER,
    table=LEDGER,
    redelivery_horizon: str | None = None,
) -> None:
    """Keep the daily totals table at ``out_dir`` current until caught up.

    Each micro-batch publishes the (small) totals table from the aggregation
    state in complete mode as a new snapshot; a replayed batch publishes the
    same totals again, and readers take the latest complete snapshot.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    w = Warehouse(spark, base_dir)
    loc = w.location(table)
    static = w.require(table)
    stream = secure_stream(ledger_stream(spark, base_dir, loc), static, w.catalog(), table, user)

    totals = SnapshotTable(spark, out_dir, TOTALS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals.write(batch)

    q = (
        daily_totals_query(
            stream.select("entry_id", "booked_at", "business_unit", "amount", "ingested_at"), redelivery_horizon
        )
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals published by the latest micro-batch."""
    return SnapshotTable(spark, out_dir, TOTALS).read()


def streaming_visible_daily_totals(spark: SparkSession, base_dir: str, user: str = BI_READER) -> DataFrame:
    """Daily totals over one user's permitted ledger rows after the whole stream has arrived."""
    root = new_state_dir(spark, "stream_daily")
    run_daily_totals(spark, base_dir, f"{root}/out", f"{root}/checkpoint", user)
    return latest_totals(spark, f"{root}/out")
