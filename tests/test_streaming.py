"""Streaming reads deliver what the batch reads return."""

from __future__ import annotations

from rowguard.plans import secure_reports as S
from rowguard.streaming import secure_stream as T


def test_streaming_read_equals_batch_read(spark, sf01):
    streamed = T.streaming_secure_read(spark, sf01)
    batch = S.secure_read(spark, sf01)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_streaming_daily_totals_equal_batch_report(spark, sf01):
    streamed = T.streaming_visible_daily_totals(spark, sf01)
    batch = S.ledger_secure_daily(spark, sf01).drop("late_entries")
    a = {(r.day, r.business_unit): (r.entries, round(r.total_amount or 0, 6)) for r in streamed.collect()}
    b = {(r.day, r.business_unit): (r.entries, round(r.total_amount or 0, 6)) for r in batch.collect()}
    assert a == b


def _staged_warehouse(spark, src, root):
    """A warehouse folder whose ledger is a folder of files that can grow."""
    for name in ("policy_catalog", "target_tables"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    ledger = spark.read.parquet(f"{src}/ledger_entries.parquet")
    first = ledger.where("entry_id % 2 = 0")
    second = ledger.where("entry_id % 2 = 1")
    first.repartition(3).write.parquet(f"{root}/ledger_entries.parquet")
    return second


def test_stream_resumes_without_loss_or_repeats(spark, sf01, tmp_path):
    root = str(tmp_path / "wh")
    rest = _staged_warehouse(spark, sf01, root)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    T.run_secure_read(spark, root, out, ckpt)
    rest.repartition(2).write.mode("append").parquet(f"{root}/ledger_entries.parquet")
    T.run_secure_read(spark, root, out, ckpt)
    streamed = spark.read.parquet(out)
    batch = S.secure_read(spark, root)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_daily_totals_resume_without_double_counting(spark, sf01, tmp_path):
    root = str(tmp_path / "wh")
    rest = _staged_warehouse(spark, sf01, root)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    T.run_daily_totals(spark, root, out, ckpt)
    # Re-deliver some already seen entries along with the rest.
    again = spark.read.parquet(f"{root}/ledger_entries.parquet").limit(50)
    rest.unionByName(again).repartition(2).write.mode("append").parquet(f"{root}/ledger_entries.parquet")
    T.run_daily_totals(spark, root, out, ckpt)
    got = {(r.day, r.business_unit): (r.entries, round(r.total_amount or 0, 6)) for r in T.latest_totals(spark, out).collect()}
    want = {
        (r.day, r.business_unit): (r.entries, round(r.total_amount or 0, 6))
        for r in S.ledger_secure_daily(spark, root).collect()
    }
    assert got == want


def test_daily_totals_with_a_redelivery_horizon(spark, sf01, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    T.run_daily_totals(spark, sf01, out, ckpt, redelivery_horizon="3650 days")
    got = {(r.day, r.business_unit): r.entries for r in T.latest_totals(spark, out).collect()}
    want = {(r.day, r.business_unit): r.entries for r in S.ledger_secure_daily(spark, sf01).collect()}
    assert got == want
