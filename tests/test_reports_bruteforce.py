"""Report jobs against brute-force versions, on a small warehouse folder the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowguard.plans import audit_reports as AR
from rowguard.plans import secure_reports as S
from rowguard.plans import sync_jobs as SJ
from tests.compare import assert_same, duck

T = dt.datetime(2026, 8, 1, 2, 0, tzinfo=dt.timezone.utc)
CATALOG = "proyecto string, dataset string, tabla string, usuario string, policy_name string, condiciones string"

# Made-up policies for a made-up analyst on the shared demo tables.
POLICIES = [
    ("demo", "tpch", "customer", "user:ana@example.com", "p1", "c_nationkey IN (1, 2, 3)"),
    ("demo", "tpch", "customer", "user:ana@example.com", "p2", "c_acctbal > 9000"),
    ("demo", "tpch", "orders", "user:ana@example.com", "p3", "o_orderstatus = 'F'"),
    ("demo", "tpch", "orders", "user:bo@example.com", "p4", "o_totalprice < 1000"),
]


@pytest.fixture(scope="module")
def warehouse(spark, sf01, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    for name in ("customer", "orders", "part", "ledger_entries", "target_tables", "audit_log", "access_rules"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(POLICIES, CATALOG).write.parquet(f"{root}/policy_catalog.parquet")
    return root


def test_secure_join_matches_sql(spark, warehouse):
    sql = """
        SELECT c_custkey, c_name, count(*) AS orders, sum(o_totalprice) AS total_price
        FROM (SELECT * FROM customer WHERE (c_nationkey IN (1, 2, 3)) OR (c_acctbal > 9000)) c
        JOIN (SELECT * FROM orders WHERE o_orderstatus = 'F') o ON o.o_custkey = c.c_custkey
        GROUP BY c_custkey, c_name
    """
    df = S.secure_join_orders_customer(spark, warehouse, user="ana@example.com")
    assert df.count() > 0
    assert_same(df, warehouse, sql)
    # A policy on one table never reveals rows of the other: bo has none on customer.
    assert S.secure_join_orders_customer(spark, warehouse, user="bo@example.com").count() == 0


def test_open_if_unprotected_and_denied(spark, warehouse):
    part = spark.read.parquet(f"{warehouse}/part.parquet")
    assert S.secure_read_open_if_unprotected(spark, warehouse, user="anyone@example.com").count() == part.count()
    denied = {r.tabla: r.visible_rows for r in S.secure_read_denied(spark, warehouse).collect()}
    assert denied == {"ledger_entries": 0, "customer": 0}


def test_as_of_batch_matches_spelled_out_filters(spark, sf01):
    audit = spark.read.parquet(f"{sf01}/audit_log.parquet")
    m = audit.agg(F.max("batch_id")).first()[0]
    user = "user:svc-bi-lector@corp.example"
    texts = sorted(
        r[0]
        for r in audit.where((F.col("batch_id") == m - 1) & (F.col("tabla") == "ledger_entries") & (F.col("usuario") == user))
        .select("condiciones").distinct().collect()
    )
    assert texts
    pred = " OR ".join(f"({t})" for t in texts)
    assert_same(S.secure_read_as_of_batch(spark, sf01), sf01, f"SELECT entry_id, booked_at, amount FROM ledger_entries WHERE {pred}")


def test_nobody_is_exactly_the_complement(spark, sf01):
    everyone = {r[0] for r in S.visible_rows_by_user(spark, sf01).select("entry_id").distinct().collect()}
    nobody = S.rows_visible_to_nobody(spark, sf01)
    ids = [r[0] for r in nobody.select("entry_id").collect()]
    _, all_rows = duck(sf01, "SELECT entry_id FROM ledger_entries")
    assert sorted(ids) == sorted(r[0] for r in all_rows if r[0] not in everyone)


def test_change_detection_job_matches_sql(spark, sf01):
    sql = """
    WITH cur AS (SELECT * FROM audit_log WHERE batch_id = (SELECT max(batch_id) FROM audit_log)),
    prev AS (SELECT * FROM audit_log WHERE batch_id = (SELECT max(batch_id) FROM audit_log) - 1)
    SELECT (SELECT max(batch_id) FROM audit_log) AS batch_id, coalesce(c.hash_id, p.hash_id) AS hash_id,
           CASE WHEN c.hash_id IS NULL THEN 'ELIMINADA' WHEN p.hash_id IS NULL THEN 'NUEVA' ELSE 'EXISTENTE' END AS estado,
           TIMESTAMPTZ '2026-08-01 02:00:00+00' AS fecha,
           CASE WHEN c.hash_id IS NULL THEN p.proyecto ELSE c.proyecto END AS proyecto,
           CASE WHEN c.hash_id IS NULL THEN p.dataset ELSE c.dataset END AS dataset,
           CASE WHEN c.hash_id IS NULL THEN p.tabla ELSE c.tabla END AS tabla,
           CASE WHEN c.hash_id IS NULL THEN p.usuario ELSE c.usuario END AS usuario,
           CASE WHEN c.hash_id IS NULL THEN p.policy_name ELSE c.policy_name END AS policy_name,
           CASE WHEN c.hash_id IS NULL THEN p.condiciones ELSE c.condiciones END AS condiciones
    FROM cur c FULL OUTER JOIN prev p ON c.tabla = p.tabla AND c.hash_id = p.hash_id
    """
    assert_same(SJ.change_detection_job(spark, sf01, run_ts=T), sf01, sql)
    assert_same(SJ.change_report_write(spark, sf01, run_ts=T), sf01, sql)
    hash_only = sql.replace("ON c.tabla = p.tabla AND c.hash_id = p.hash_id", "ON c.hash_id = p.hash_id")
    assert_same(AR.changes_hash_only(spark, sf01, run_ts=T), sf01, hash_only)


def test_audit_append_adds_one_batch_and_keeps_the_rest(spark, sf01):
    out = SJ.audit_append(spark, sf01, run_ts=T)
    given = spark.read.parquet(f"{sf01}/audit_log.parquet")
    m = given.agg(F.max("batch_id")).first()[0]
    old = out.where(F.col("batch_id") <= m)
    cols = [c for c in given.columns]
    assert old.select(*cols).exceptAll(given.select(*cols)).isEmpty() and given.select(*cols).exceptAll(old.select(*cols)).isEmpty()
    new = out.where(F.col("batch_id") == m + 1)
    expected = AR.audit_rows(spark, sf01, run_ts=T)
    assert new.exceptAll(expected).isEmpty() and expected.exceptAll(new).isEmpty() and new.count() > 0
    assert {r.estado for r in new.collect()} == {"VIGENTE"}


def test_request_variant_returns_whole_audit_with_status(spark, sf01):
    out = SJ.policy_sync_http_variant(spark, sf01, run_ts=T)
    given = spark.read.parquet(f"{sf01}/audit_log.parquet")
    m = given.agg(F.max("batch_id")).first()[0]
    assert out.where(F.col("batch_id") <= m).count() == given.count()
    assert {r.estado for r in out.where(F.col("batch_id") <= m).select("estado").distinct().collect()} == {"DEPRECADO"}
    assert {r.estado for r in out.where(F.col("batch_id") == m + 1).select("estado").distinct().collect()} == {"VIGENTE"}


def test_replay_numbers_batches_in_order(spark, sf01):
    out = SJ.sync_replay_versions(spark, sf01, run_ts=T).collect()
    given = spark.read.parquet(f"{sf01}/audit_log.parquet")
    m = given.agg(F.max("batch_id")).first()[0]
    batches = {r.version: r.batch_id for r in out}
    assert sorted(batches.values()) == list(range(m + 1, m + 1 + len(batches)))
    assert [batches[v] for v in sorted(batches)] == sorted(batches.values())
    first = {r.estado: r.n for r in out if r.version == min(batches)}
    once = {r.estado: r["count"] for r in SJ.policy_sync(spark, sf01, version=min(batches), run_ts=T).groupBy("estado").count().collect()}
    assert first == once
