"""Physical plan checks: work stays in the JVM and filters reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from rowguard.plans import audit_reports as AR
from rowguard.plans import rule_reports as RR
from rowguard.plans import secure_reports as SR

T = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = {
    "compile": lambda s, d: RR.policy_compile(s, d),
    "issues": lambda s, d: RR.rule_issues(s, d),
    "validation": lambda s, d: RR.atom_validation(s, d),
    "diff": lambda s, d: AR.changes_for_batch(s, d, run_ts=T),
    "history": lambda s, d: AR.audit_policy_history(s, d),
    "read": lambda s, d: SR.secure_read(s, d),
    "many": lambda s, d: SR.visible_rows_by_user(s, d),
    "counts": lambda s, d: SR.visible_row_counts(s, d),
    "aggregate": lambda s, d: SR.secure_aggregate_by_user(s, d),
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, sf01, name):
    plan = plan_of(JOBS[name](spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_audit_batches_are_pruned(spark, sf01):
    plan = plan_of(AR.changes_for_batch(spark, sf01, batch=18, run_ts=T))
    assert "EqualTo(batch_id,18)" in plan and "EqualTo(batch_id,17)" in plan


def test_compile_reads_one_version_and_broadcasts_the_catalog(spark, sf01):
    plan = plan_of(RR.policy_compile(spark, sf01))
    assert "EqualTo(version," in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [RR.grantee_normalize, RR.policy_compile_raw_grouping])
def test_columns_that_differ_by_case_can_be_stored(spark, sf01, tmp_path, job):
    df = job(spark, sf01)
    df.write.parquet(f"{tmp_path}/out")
    stored = df.sparkSession.read.parquet(f"{tmp_path}/out")
    assert stored.columns == df.columns and {"Usuario", "usuario"} <= set(stored.columns)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
