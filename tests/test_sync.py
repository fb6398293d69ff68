"""The sync job: revoke, install, audit, status, change report and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rowguard.operators import audit as A
from rowguard.plans.sync import SyncState, SyncStopped, _mark, sync
from tests.rules_data import RUN_1, RUN_2, V1, V2, rules, targets


def fresh_state(spark):
    return SyncState(spark, tempfile.mkdtemp(prefix="rowguard-sync-"))


def counts(df):
    return {r.estado: r["count"] for r in df.groupBy("estado").count().collect()}


def test_two_batches(spark):
    state = fresh_state(spark)
    first = sync(state, rules(spark, V1), targets(spark), RUN_1)
    assert first.batch_id == 1 and counts(first.report) == {"NUEVA": 5}
    second = sync(state, rules(spark, V2), targets(spark), RUN_2)
    assert second.batch_id == 2
    assert counts(second.report) == {"NUEVA": 2, "ELIMINADA": 3, "EXISTENTE": 2}
    batch2 = state.audit.read().where(F.col("batch_id") == 2).count()
    assert counts(second.report)["NUEVA"] + counts(second.report)["EXISTENTE"] == batch2
    audit = A.with_status(state.audit.read())
    assert audit.count() == 9 and counts(audit) == {"DEPRECADO": 5, "VIGENTE": 4}
    # The supplier policy survives: version 2 no longer names that table.
    assert state.catalog.read().count() == 5
    assert second.revoked.count() == 4
    assert counts(state.report.read()) == {"NUEVA": 2, "ELIMINADA": 3, "EXISTENTE": 2}


def test_rerun_is_all_unchanged(spark):
    state = fresh_state(spark)
    sync(state, rules(spark, V1), targets(spark), RUN_1)
    again = sync(state, rules(spark, V1), targets(spark), RUN_2)
    assert counts(again.report) == {"EXISTENTE": 5}


def test_nothing_compiled_writes_no_batch(spark):
    state = fresh_state(spark)
    sync(state, rules(spark, V1), targets(spark), RUN_1)
    empty = [("demo", "tpch", "customer", "a@x", None, None, None, None)]
    res = sync(state, rules(spark, empty), targets(spark), RUN_2)
    assert res.batch_id is None and res.report.count() == 0
    assert state.audit.batches() == [1]
    # The customer table was named, so its policies were revoked.
    assert state.catalog.read().where(F.col("tabla") == "customer").count() == 0


def test_quarantine_keeps_hostile_atoms_out(spark):
    state = fresh_state(spark)
    # Made-up condition that tries to escape its clause.
    hostile = V1 + [("demo", "tpch", "orders", "eve@example.com", "o_orderstatus", "= 'F') OR (1=1", None, None)]
    res = sync(state, rules(spark, hostile), targets(spark), RUN_1)
    users = {r.usuario for r in state.catalog.read().collect()}
    assert "user:eve@example.com" not in users
    assert res.quarantined.where(F.col("reason") == "parenthesis").count() == 1


def test_restart_after_each_step_matches_one_run(spark):
    clean = fresh_state(spark)
    sync(clean, rules(spark, V1), targets(spark), RUN_1)
    for step in ("compile", "catalog", "audit"):
        state = fresh_state(spark)
        try:
            sync(state, rules(spark, V1), targets(spark), RUN_1, run_id="r", stop_after=step)
        except SyncStopped:
            pass
        sync(state, rules(spark, V1), targets(spark), RUN_1, run_id="r")
        for a, b in [(state.catalog.read(), clean.catalog.read()), (state.audit.read(), clean.audit.read()),
                     (state.report.read(), clean.report.read())]:
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_hash_only_pairing_multiplies_matches(spark):
    rows = [
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1", None, None),
        ("demo", "tpch", "orders", "a@x", "c_nationkey", "= 1", None, None),
    ]
    state = fresh_state(spark)
    sync(state, rules(spark, rows), targets(spark), RUN_1, validate=False)
    res = sync(state, rules(spark, rows), targets(spark), RUN_2, validate=False, key="hash")
    assert counts(res.report) == {"EXISTENTE": 4}


def test_daily_variant_options(spark):
    import hashlib

    state = fresh_state(spark)
    rows = [
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1", None, None),
        ("demo", "tpch", "customer", "a@x", "c_mktsegment", "= 'BUILDING'", None, None),
    ]
    res = sync(state, rules(spark, rows), targets(spark), RUN_1, hash_mode="last_row", key="hash", audit_status=False)
    audit = state.audit.read().collect()
    assert len(audit) == 1 and audit[0].estado is None
    want = hashlib.sha256("demo|tpch|user:a@x|[\"c_mktsegment = 'BUILDING'\"]".encode()).hexdigest()
    assert audit[0].hash_id == want
    assert res.report.first().hash_id == want


def test_scope_all_revokes_every_policy(spark):
    state = fresh_state(spark)
    sync(state, rules(spark, V1), targets(spark), RUN_1)
    sync(state, rules(spark, V2), targets(spark), RUN_2, scope="all")
    assert state.catalog.read().count() == 4


def test_policy_sync_report_matches_sql(spark, sf01):
    import datetime as dt

    from rowguard.operators.rules import atom_validation
    from rowguard.plans import rule_reports as RR
    from rowguard.plans import sync_jobs as SJ
    from rowguard.plans.warehouse import Warehouse
    from tests.compare import assert_same

    w = Warehouse(spark, sf01)
    assert atom_validation(w.rules(), w.targets()).isEmpty()
    t = dt.datetime(2026, 8, 1, 2, 0, tzinfo=dt.timezone.utc)
    sql = f"""
    WITH cur AS ({RR.POLICY_COMPILE_SQL}),
    prev AS (SELECT * FROM audit_log WHERE batch_id = (SELECT max(batch_id) FROM audit_log))
    SELECT (SELECT max(batch_id) + 1 FROM audit_log) AS batch_id, coalesce(c.hash_id, p.hash_id) AS hash_id,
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
    assert_same(SJ.policy_sync(spark, sf01, run_ts=t), sf01, sql)


def test_strict_fails_before_any_write(spark):
    import pytest

    from rowguard.plans.sync import RuleIssuesFound

    state = fresh_state(spark)
    with pytest.raises(RuleIssuesFound):
        sync(state, rules(spark, V1), targets(spark), RUN_1, strict=True)
    assert state.audit.batches() == [] and state.catalog.read().count() == 0


def test_catalog_keeps_times_of_kept_policies(spark):
    state = fresh_state(spark)
    sync(state, rules(spark, V1), targets(spark), RUN_1)
    sync(state, rules(spark, V2), targets(spark), RUN_2)
    rows = {(r.tabla, r.usuario): r for r in state.catalog.read().collect()}
    kept = rows[("supplier", "user:bo@example.com")]
    fresh = rows[("customer", "user:ana@example.com")]
    utc = RUN_1.replace(tzinfo=None)
    assert kept.creation_time == utc and kept.last_modified_time == utc
    assert fresh.last_modified_time == RUN_2.replace(tzinfo=None)


def test_changed_rules_at_the_same_time_are_a_new_batch(spark, tmp_path):
    state = SyncState(spark, str(tmp_path / "again"))
    assert sync(state, rules(spark, V1), targets(spark), RUN_1).batch_id == 1
    assert sync(state, rules(spark, V1), targets(spark), RUN_1).batch_id == 1
    assert sync(state, rules(spark, V2), targets(spark), RUN_1).batch_id == 2


def test_restart_completes_a_partly_written_audit_batch(spark):
    clean = fresh_state(spark)
    sync(clean, rules(spark, V1), targets(spark), RUN_1)
    want = clean.audit.read()
    for left_behind in (0, 2):
        state = fresh_state(spark)
        try:
            sync(state, rules(spark, V1), targets(spark), RUN_1, run_id="r", stop_after="catalog")
        except SyncStopped:
            pass
        _mark(state, "r", "batch", 1)
        os.makedirs(f"{state.audit.root}/batch_id=1")
        if left_behind:
            state.audit.append(want.orderBy("usuario", "tabla").limit(left_behind))
        sync(state, rules(spark, V1), targets(spark), RUN_1, run_id="r")
        got = state.audit.read()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
