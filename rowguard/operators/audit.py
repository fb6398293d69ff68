"""Operators on the audit log: batch numbers, status, snapshots and change reports.

The audit log holds one row per compiled policy per sync run; the rows of
one run share a batch number. Status is derived on read: rows of the latest
batch are current (VIGENTE) and every older row is superseded (DEPRECADO).
The change report pairs a batch with the batch number below it on
(tabla, hash_id), or on hash_id alone as the daily variant does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.schemas import (
    AUDIT_COLUMNS,
    CHANGE_COLUMNS,
    CURRENT,
    KEY4,
    NEW,
    REMOVED,
    SNAPSHOT_COLUMNS,
    SUPERSEDED,
    UNCHANGED,
)


def max_batch(audit: DataFrame) -> int | None:
    """Largest batch_id, or None for an empty log (one scalar to the driver)."""
    v = audit.agg(F.max("batch_id")).first()[0]
    return int(v) if v is not None else None


def next_batch_id(audit: DataFrame) -> int:
    """The batch number the next run writes: largest + 1, or 1 when empty."""
    m = max_batch(audit)
    return 1 if m is None else m + 1


def next_batch(audit: DataFrame) -> DataFrame:
    """One row ``next_batch`` computed as a Spark aggregate."""
    return audit.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("long").alias("next_batch"))


def compare_batches(audit: DataFrame) -> DataFrame:
    """One row with the largest batch number and the number below it; none when empty."""
    return (
        audit.agg(F.max("batch_id").alias("batch_actual"))
        .where(F.col("batch_actual").isNotNull())
        .select(
            F.col("batch_actual").cast("long"), (F.col("batch_actual") - 1).cast("long").alias("batch_anterior")
        )
    )


def ts_literal(run_ts: dt.datetime) -> Column:
    """A timestamp literal for one instant; naive datetimes are taken as UTC.

    Built from the instant itself (an offset-aware string), so the session
    time zone cannot shift it.
    """
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    text = run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    return F.lit(text).cast("timestamp")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def audit_rows(policies: DataFrame, batch_id: int, run_ts: dt.datetime, status: bool = True) -> DataFrame:
    """Audit rows of one run: each policy with the run time, batch number, hash and status."""
    return policies.select(
        *KEY4, "policy_name", "condiciones",
        ts_literal(run_ts).alias("fecha"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        "hash_id",
        (F.lit(CURRENT) if status else F.lit(None)).cast("string").alias("estado"),
    )


def with_status(audit: DataFrame) -> DataFrame:
    """Every audit row with estado derived from the latest batch number.

    The latest number is one aggregate row joined back by broadcast (a
    one-row side), so the log is scanned twice and never shuffled.
    """
    latest = F.broadcast(audit.agg(F.max("batch_id").alias("_m")))
    return audit.crossJoin(latest).select(
        *[c for c in AUDIT_COLUMNS if c != "estado"],
        F.when(F.col("batch_id") == F.col("_m"), F.lit(CURRENT)).otherwise(F.lit(SUPERSEDED)).alias("estado"),
    ).select(*AUDIT_COLUMNS)


def batch_counts(audit: DataFrame) -> DataFrame:
    """Per batch: rows, distinct policies and the first and last write time."""
    return audit.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("nrows"),
        F.countDistinct(*KEY4).alias("npolicies"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )


def batch_snapshot(audit: DataFrame, batch_id: int) -> DataFrame:
    """The seven compared columns of one batch, repeats kept (pruned partition)."""
    return audit.where(F.col("batch_id") == F.lit(batch_id)).select(*SNAPSHOT_COLUMNS)


def classify(current: DataFrame, previous: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two snapshots on ``keys``; estado per pair or unmatched row.

    Attributes come from the current side when present. Returns
    ``estado`` plus the seven snapshot columns.
    """
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in SNAPSHOT_COLUMNS], F.lit(True).alias("_cur"))
    prev = previous.select(*[F.col(c).alias(f"p_{c}") for c in SNAPSHOT_COLUMNS], F.lit(True).alias("_prev"))
    on = None
    for k in keys:
        cond = F.col(f"c_{k}") == F.col(f"p_{k}")
        on = cond if on is None else on & cond
    j = cur.join(prev, on, "full_outer")
    estado = (
        F.when(F.col("_cur").isNull(), F.lit(REMOVED))
        .when(F.col("_prev").isNull(), F.lit(NEW))
        .otherwise(F.lit(UNCHANGED))
    )
    picked = [
        F.when(F.col("_cur").isNotNull(), F.col(f"c_{c}")).otherwise(F.col(f"p_{c}")).alias(c)
        for c in SNAPSHOT_COLUMNS
    ]
    return j.select(estado.alias("estado"), *picked)


def diff_batches(
    audit: DataFrame,
    current_batch: int,
    run_ts: dt.datetime,
    key: str = "table_hash",
    current: DataFrame | None = None,
) -> DataFrame:
    """Change report of ``current_batch`` against the batch number below it.

    key: ``"table_hash"`` pairs rows on (tabla, hash_id); ``"hash"`` pairs on
    hash_id alone. ``current`` overrides the current rows (a run's rows not
    yet written). Every match is kept, so m and n copies give m*n rows.
    """
    keys = ["tabla", "hash_id"] if key == "table_hash" else ["hash_id"]
    cur = current.select(*SNAPSHOT_COLUMNS) if current is not None else batch_snapshot(audit, current_batch)
    prev = batch_snapshot(audit, current_batch - 1)
    c = classify(cur, prev, keys)
    return c.select(
        F.lit(current_batch).cast("long").alias("batch_id"),
        "hash_id", "estado",
        ts_literal(run_ts).alias("fecha"),
        *[x for x in SNAPSHOT_COLUMNS if x != "hash_id"],
    ).select(*CHANGE_COLUMNS)


def change_detection(audit: DataFrame, run_ts: dt.datetime, key: str = "table_hash") -> DataFrame:
    """Report of the largest batch against the number below it; empty for an empty log."""
    m = max_batch(audit)
    if m is None:
        return diff_batches(audit.limit(0), 0, run_ts, key).limit(0)
    return diff_batches(audit, m, run_ts, key)


def changes_first_batch(audit: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Batch 1 reported alone: nothing precedes it, so every row is new."""
    return diff_batches(audit, 1, run_ts)


def churn_by_batch(audit: DataFrame) -> DataFrame:
    """NUEVA / ELIMINADA / EXISTENTE counts of every batch against the number below it.

    One distributed self join for the whole log: each row is paired with the
    rows of the batch number above it on (batch, tabla, hash_id), so the
    work spreads over batches instead of looping on the driver.
    """
    rows = audit.select("batch_id", "tabla", "hash_id")
    cur = rows.select(F.col("batch_id").alias("b"), F.col("tabla").alias("t"), F.col("hash_id").alias("h"), F.lit(True).alias("_cur"))
    prev = rows.select(
        (F.col("batch_id") + 1).alias("pb"), F.col("tabla").alias("pt"), F.col("hash_id").alias("ph"), F.lit(True).alias("_prev")
    )
    j = cur.join(prev, (F.col("b") == F.col("pb")) & (F.col("t") == F.col("pt")) & (F.col("h") == F.col("ph")), "full_outer")
    present = rows.select(F.col("batch_id").alias("batch_id")).distinct()
    classified = j.select(
        F.coalesce(F.col("b"), F.col("pb")).alias("batch_id"),
        F.when(F.col("_cur").isNull(), F.lit(REMOVED)).when(F.col("_prev").isNull(), F.lit(NEW)).otherwise(F.lit(UNCHANGED)).alias("estado"),
    )
    return (
        classified.join(present, "batch_id", "left_semi")
        .groupBy("batch_id", "estado")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hash_verify(audit: DataFrame) -> DataFrame:
    """Per batch: rows, rows whose hash_id equals the filter fingerprint, and the rest."""
    from rowguard.functions import fingerprint

    ok = F.col("hash_id") == fingerprint("proyecto", "dataset", "usuario", "condiciones")
    return (
        audit.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("matching"))
        .withColumn("mismatching", F.col("rows") - F.col("matching"))
    )


def duplicate_rows(audit: DataFrame) -> DataFrame:
    """Sets of audit rows equal in all ten columns (NULL equals NULL), with their size."""
    return (
        audit.groupBy(*AUDIT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_id", *KEY4, "policy_name", "fecha", "copies")
    )


def batch_anomalies(audit: DataFrame, reuse_gap_hours: int = 12) -> DataFrame:
    """(batch_id, anomaly): gap, reused, out_of_order and repeated_rows.

    Per-batch statistics are one aggregate (a row per batch); the ordering
    checks run over those few rows only.
    """
    stats = audit.groupBy("batch_id").agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    later_lo = F.min("lo").over(Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing))
    s = stats.withColumn("later_lo", later_lo)
    reused = s.where(F.col("hi") > F.col("lo") + F.expr(f"INTERVAL {int(reuse_gap_hours)} HOURS")).select(
        "batch_id", F.lit("reused").alias("anomaly")
    )
    out_of_order = s.where(F.col("hi") > F.col("later_lo")).select("batch_id", F.lit("out_of_order").alias("anomaly"))
    numbers = stats.agg(F.max("batch_id").alias("m")).where(F.col("m") >= 1).select(
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("m").cast("long"))).alias("batch_id")
    )
    gaps = numbers.join(stats.select("batch_id"), "batch_id", "left_anti").select("batch_id", F.lit("gap").alias("anomaly"))
    repeated = duplicate_rows(audit).select("batch_id").distinct().select("batch_id", F.lit("repeated_rows").alias("anomaly"))
    return gaps.unionByName(reused).unionByName(out_of_order).unionByName(repeated)


def policy_history(audit: DataFrame) -> DataFrame:
    """Per (table, grantee): first and last batch, batches, distinct filters, edits, current."""
    per_batch = (
        audit.select(*KEY4, "batch_id", "condiciones")
        .distinct()
        .groupBy(*KEY4, "batch_id")
        .agg(F.array_sort(F.collect_set("condiciones")).alias("filters"))
    )
    w = Window.partitionBy(*KEY4).orderBy("batch_id")
    edits = per_batch.withColumn("_prev", F.lag("filters").over(w)).withColumn(
        "_edit", F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("filters")), 1).otherwise(0)
    )
    latest = F.broadcast(audit.agg(F.max("batch_id").alias("_m")))
    hist = edits.groupBy(*KEY4).agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.size(F.array_distinct(F.flatten(F.collect_list("filters")))).cast("long").alias("filters"),
        F.sum("_edit").cast("long").alias("edits"),
    )
    return hist.crossJoin(latest).select(
        *KEY4, "first_batch", "last_batch", "batches", "filters", "edits",
        (F.col("last_batch") == F.col("_m")).alias("current"),
    )


def as_of(audit: DataFrame, instant: dt.datetime) -> DataFrame:
    """Filters in force at ``instant``: the batch whose last write is the latest not after it."""
    at = ts_literal(instant)
    stats = audit.groupBy("batch_id").agg(F.max("fecha").alias("hi")).where(F.col("hi") <= at)
    chosen = stats.orderBy(F.col("hi").desc(), F.col("batch_id").desc()).limit(1).select("batch_id")
    return (
        audit.where(F.col("fecha") <= at)
        .join(F.broadcast(chosen), "batch_id", "left_semi")
        .select(*KEY4, "condiciones", "batch_id")
        .distinct()
    )


def runs(audit: DataFrame, gap_hours: int = 12) -> DataFrame:
    """(old_batch_id, window, batch_id): which run the rows of a stored batch and time window belong to.

    A run is the rows of one stored batch number, split wherever more than
    ``gap_hours`` lie between one row and the next. Runs are numbered from 1 by
    their first row. Rows within one window of that length are never split, so
    only the ends of windows are compared, a few for each run.
    """
    w = audit.groupBy(F.col("batch_id").alias("old_batch_id"), run_window(gap_hours).alias("window")).agg(
        F.min("fecha").alias("start"), F.max("fecha").alias("stop")
    )
    in_batch = Window.partitionBy("old_batch_id").orderBy("window")
    apart = F.col("start") > F.lag("stop").over(in_batch) + F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    w = w.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    w = w.withColumn("part", F.sum("apart").over(in_batch))
    w = w.withColumn("first", F.min("start").over(Window.partitionBy("old_batch_id", "part")))
    number = F.dense_rank().over(Window.orderBy("first", "old_batch_id", "part"))
    return w.select("old_batch_id", "window", number.cast("long").alias("batch_id"), F.col("first").alias("run_start"))


def run_starts(audit: DataFrame, gap_hours: int = 12) -> list[dt.datetime]:
    """When each run began, in order: one moment for each run, in UTC whatever the local time zone."""
    starts = runs(audit, gap_hours).select("batch_id", F.unix_micros("run_start")).distinct().orderBy("batch_id")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [epoch + dt.timedelta(microseconds=micros) for _, micros in starts.collect()]


def run_window(gap_hours: int = 12) -> Column:
    """The number of the time window that an audit row was written in."""
    return F.floor(F.unix_micros("fecha") / F.lit(gap_hours * 3_600_000_000))


def repaired(audit: DataFrame, gap_hours: int = 12) -> DataFrame:
    """The audit log with a number for each run, each row once and fingerprints of whole filters.

    Adds ``old_batch_id``. The latest run is current, all others are superseded.
    Repairing a repaired log changes nothing but ``old_batch_id``.
    """
    from rowguard.functions import fingerprint

    texts = [*KEY4, "policy_name", "condiciones", "fecha"]
    rows = audit.select(*texts, F.col("batch_id").alias("old_batch_id")).distinct().withColumn("window", run_window(gap_hours))
    numbers = runs(audit, gap_hours)
    last = F.broadcast(numbers.agg(F.max("batch_id").alias("last")))
    return rows.join(numbers, ["old_batch_id", "window"]).crossJoin(last).select(
        *texts, "batch_id", fingerprint("proyecto", "dataset", "usuario", "condiciones").alias("hash_id"),
        F.when(F.col("batch_id") == F.col("last"), F.lit(CURRENT)).otherwise(F.lit(SUPERSEDED)).alias("estado"), "old_batch_id",
    )


def in_runs(audit: DataFrame, gap_hours: int = 12) -> DataFrame:
    """The audit log's texts and times with the number of each row's run instead of its stored batch."""
    rows = audit.select(*KEY4, "policy_name", "condiciones", "fecha", F.col("batch_id").alias("old_batch_id"))
    rows = rows.withColumn("window", run_window(gap_hours))
    return rows.join(runs(audit, gap_hours), ["old_batch_id", "window"]).drop("old_batch_id", "window", "run_start")


def compacted(audit: DataFrame, gap_hours: int = 12) -> DataFrame:
    """One row for each unbroken stretch of runs in which a policy kept its filter.

    A policy's runs are gathered as numbers, one for each run at most, so its
    filter text is shuffled once a task however many snapshots repeat it.
    ``valid_to`` is the start of the run after the stretch, NULL while the policy stands.
    """
    from rowguard.functions import fingerprint

    texts = [*KEY4, "policy_name", "condiciones"]
    held = in_runs(audit, gap_hours).groupBy(*texts).agg(F.array_sort(F.collect_set("batch_id")).alias("held"))
    held = held.withColumn("first_run", F.array_except("held", F.transform("held", lambda n: n + 1)))
    held = held.withColumn("last_run", F.array_except("held", F.transform("held", lambda n: n - 1)))
    stretches = held.select(*texts, F.inline(F.arrays_zip("first_run", "last_run")))
    starts = runs(audit, gap_hours).select("batch_id", "run_start").distinct()
    begun = starts.select(F.col("batch_id").alias("first_run"), F.col("run_start").alias("valid_from"))
    ended = starts.select((F.col("batch_id") - 1).alias("last_run"), F.col("run_start").alias("valid_to"))
    return stretches.join(begun, "first_run").join(ended, "last_run", "left").select(
        *texts, fingerprint("proyecto", "dataset", "usuario", "condiciones").alias("hash_id"),
        "first_run", "last_run", "valid_from", "valid_to",
    )


def policies_of_run(audit: DataFrame, run: int | None = None, gap_hours: int = 12) -> DataFrame:
    """One policy for each table and grantee of a run (default: the last but one), with its fingerprint.

    Of several rows the latest counts, then the greatest filter and name.
    """
    from rowguard.functions import fingerprint

    rows = in_runs(audit, gap_hours)
    if run is None:
        last = F.broadcast(runs(audit, gap_hours).agg((F.max("batch_id") - 1).alias("batch_id")))
        rows = rows.join(last, "batch_id", "left_semi")
    else:
        rows = rows.where(F.col("batch_id") == run)
    newest = rows.groupBy(*KEY4).agg(F.max(F.struct("fecha", "condiciones", "policy_name")).alias("newest"))
    return newest.select(
        *KEY4, "newest.policy_name", "newest.condiciones",
        fingerprint("proyecto", "dataset", "usuario", "newest.condiciones").alias("hash_id"),
    )


def latest_batch_policies(audit: DataFrame) -> DataFrame:
    """Distinct (key, grantee, name, filter) rows of the largest batch."""
    latest = F.broadcast(audit.agg(F.max("batch_id").alias("batch_id")))
    return audit.join(latest, "batch_id", "left_semi").select(*KEY4, "policy_name", "condiciones").distinct()
