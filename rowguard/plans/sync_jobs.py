"""Jobs that write: sync runs, audit appends, report and catalog replacement, rule tables.

Each job works in a fresh state folder under the cluster's shared folder
(``spark.checkpoint.dir``) that continues the given catalog and audit log,
and returns what a reader sees there after the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import audit as A
from rowguard.operators import catalog as C
from rowguard.operators.compile import compile_policies
from rowguard.operators.decompile import policies_to_rules
from rowguard.plans.sync import SyncState, SyncStopped, roll_back, run_id_for, sync
from rowguard.plans.warehouse import Warehouse
from rowguard.plans.upload_jobs import positions
from rowguard.schemas import CHANGES, NEW, POLICIES, REMOVED, RULE_TEXT, RULES, UNCHANGED, USER_PREFIX
from rowguard.session import new_state_dir
from rowguard.sources.store import SnapshotTable
from rowguard.sources.uploads import decode_uploads, write_rules_csv


def _state(w: Warehouse, purpose: str, catalog: bool = True, audit: bool = True) -> SyncState:
    root = new_state_dir(w.spark, purpose)
    return SyncState(w.spark, root, w.catalog() if catalog else None, w.audit() if audit else None)


def audit_append(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """The audit log after appending one run's rows (nothing when the run compiles nothing)."""
    w = Warehouse(spark, base_dir)
    state = _state(w, "audit_append", catalog=False)
    policies = compile_policies(w.rules(version), w.targets())
    rows = A.audit_rows(policies, A.next_batch_id(state.audit.read()), run_ts or A.now_utc())
    if not rows.isEmpty():
        state.audit.append(rows)
    return state.audit.read()


def change_detection_job(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Compare the two latest batch numbers and replace the change report when it has rows."""
    w = Warehouse(spark, base_dir)
    report = A.change_detection(w.audit(), run_ts or A.now_utc())
    table = SnapshotTable(spark, f"{new_state_dir(spark, 'changes')}/changes", CHANGES)
    table.replace_if_rows(report)
    return report


def change_report_write(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The change report table as read after the conditional replace."""
    w = Warehouse(spark, base_dir)
    table = SnapshotTable(spark, f"{new_state_dir(spark, 'changes')}/changes", CHANGES)
    table.replace_if_rows(A.change_detection(w.audit(), run_ts or A.now_utc()))
    return table.read()


def policy_sync(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Synchronise one rule version end to end; returns the change report of the new batch."""
    w = Warehouse(spark, base_dir)
    state = _state(w, "sync")
    return sync(state, w.rules(version), w.targets(), run_ts).report


def policy_sync_dag_variant(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Daily variant: last-row fingerprint, audit without status, report paired on hash alone."""
    w = Warehouse(spark, base_dir)
    state = _state(w, "sync_daily")
    return sync(
        state, w.rules(version), w.targets(), run_ts, hash_mode="last_row", key="hash", audit_status=False
    ).report


def policy_sync_http_variant(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Request variant: compile, install, audit with status; returns the whole audit with derived status."""
    w = Warehouse(spark, base_dir)
    state = _state(w, "sync_request")
    sync(state, w.rules(version), w.targets(), run_ts, write_report=False)
    return A.with_status(state.audit.read())


def sync_replay_versions(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Sync every rule version in order on top of the existing state; count each run's report."""
    w = Warehouse(spark, base_dir)
    state = _state(w, "replay")
    t0 = run_ts or A.now_utc()
    rules_all = w.all_rules()
    versions = [r[0] for r in rules_all.select("version").distinct().orderBy("version").collect()]
    parts = []
    for k, v in enumerate(versions, start=1):
        rules = rules_all.where(F.col("version") == v).drop("version")
        res = sync(state, rules, w.targets(), t0 + dt.timedelta(seconds=k), run_id=run_id_for(t0, f"v{v}"))
        if res.batch_id is None:
            continue
        parts.append(
            res.report.groupBy("estado").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(int(v)).cast("int").alias("version"), F.lit(res.batch_id).cast("long").alias("batch_id"), "estado", "n"
            )
        )
    if not parts:
        return spark.createDataFrame([], "version int, batch_id bigint, estado string, n bigint")
    # Each run's report is already on disk; checkpoint-free union of small aggregates.
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_rule_files(
    state: SyncState, uploads: DataFrame, targets: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Sync every uploaded rule file in turn, by upload time; one row for each with what its run did.

    Files are decoded once and together. An accepted file replaces the rule table
    and is then synced on what the run before left, so a call on the same state
    goes on from the last one. A refused file changes nothing and has its reason.
    Runs are a second apart from ``run_ts`` on; calling again with the same time
    resumes runs that stopped.
    """
    spark, start = state.spark, run_ts or A.now_utc()
    folder = f"{new_state_dir(spark, 'rule_files')}/decoded"
    decode_uploads(uploads).write.parquet(folder)
    decoded = spark.read.parquet(folder)
    refused = {r.upload_id: r.reason for r in decoded.where("reason is not null").select("upload_id", "reason").collect()}
    out = []
    for k, (upload,) in enumerate(uploads.orderBy("uploaded_at", "upload_id").select("upload_id").collect()):
        if upload in refused:
            out.append((upload, refused[upload], None, 0, 0, 0, 0, 0))
            continue
        rules = decoded.where(F.col("upload_id") == upload).withColumnRenamed("line", "rule_seq")
        snapshot = state.rules.write(rules.select("rule_seq", *RULE_TEXT))
        run = sync(state, state.rules.read(snapshot), targets, start + dt.timedelta(seconds=k))
        found = dict(run.report.groupBy("estado").count().collect())
        installed = 0 if run.batch_id is None else state.audit.read().where(F.col("batch_id") == run.batch_id).count()
        changes = [found.get(x, 0) for x in (NEW, REMOVED, UNCHANGED)]
        out.append((upload, None, run.batch_id, run.revoked.count(), installed, *changes))
    return spark.createDataFrame(
        out,
        "upload_id bigint, reason string, batch_id bigint, revoked bigint, installed bigint, "
        "nueva bigint, eliminada bigint, existente bigint",
    )


def rule_file_sync(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole job for every uploaded rule file, from file to change report."""
    w = Warehouse(spark, base_dir)
    return sync_rule_files(_state(w, "file_sync"), w.table("rule_uploads"), w.targets(), run_ts)


def audit_log_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """A damaged audit log rebuilt as a new table; the old one stays as it was."""
    out = f"{new_state_dir(spark, 'audit_repair')}/audit"
    A.repaired(Warehouse(spark, base_dir).audit()).write.parquet(out)
    return spark.read.parquet(out)


def audit_log_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit log with one row for each period in which a policy kept its filter, as a new table."""
    out = f"{new_state_dir(spark, 'audit_compact')}/periods"
    A.compacted(Warehouse(spark, base_dir).audit()).write.parquet(out)
    return spark.read.parquet(out)


def policy_rollback(
    spark: SparkSession, base_dir: str, run: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Undo a wrong sync: an earlier run's policies as a new batch; returns what that changes."""
    w = Warehouse(spark, base_dir)
    return roll_back(_state(w, "rollback"), w.targets(), run, run_ts).report


def policy_catalog_to_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The installed policies as a rule file, hand-made ones included.

    Policies of groups, which rules cannot express, are listed beside the file.
    """
    catalog = Warehouse(spark, base_dir).catalog()
    root = new_state_dir(spark, "catalog_rules")
    order = ["Proyecto", "Dataset", "Tabla", "policy_name", "Usuario", "place"]
    positions(policies_to_rules(catalog), order, "rule_seq").select("rule_seq", *RULE_TEXT).write.parquet(f"{root}/rules")
    rules = spark.read.parquet(f"{root}/rules")
    write_rules_csv(rules, f"{root}/rules_csv")
    catalog.where(~F.col("usuario").startswith(USER_PREFIX)).write.parquet(f"{root}/other_grantees")
    return rules


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def sync_restart_after_stop(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Stop a sync after each step, restart it, and compare with one uninterrupted run.

    One row per step: whether the final catalog, audit log and change report
    equal those of the uninterrupted run.
    """
    w = Warehouse(spark, base_dir)
    rules, targets = w.rules(version), w.targets()
    t = run_ts or A.now_utc()
    clean = _state(w, "restart_uninterrupted")
    sync(clean, rules, targets, t)
    out = []
    for step in ("compile", "catalog", "audit"):
        state = _state(w, f"restart_{step}")
        rid = run_id_for(t, step)
        try:
            sync(state, rules, targets, t, run_id=rid, stop_after=step)
        except SyncStopped:
            pass
        sync(state, rules, targets, t, run_id=rid)
        out.append(
            (
                step,
                _same(state.catalog.read(), clean.catalog.read()),
                _same(state.audit.read(), clean.audit.read()),
                _same(state.report.read(), clean.report.read()),
            )
        )
    return spark.createDataFrame(out, "stopped_after string, catalog_equal boolean, audit_equal boolean, report_equal boolean")


def policy_install(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The installed policy set after a sync, written as a new catalog snapshot."""
    w = Warehouse(spark, base_dir)
    rules = w.rules(version)
    installed = C.install(C.kept_policies(w.catalog(), rules), compile_policies(rules, w.targets()))
    table = SnapshotTable(spark, f"{new_state_dir(spark, 'install')}/catalog", POLICIES)
    sid = table.write(installed)
    return table.read(sid)


def policy_catalog_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the installed policies from the latest audit batch as a new catalog snapshot."""
    w = Warehouse(spark, base_dir)
    table = SnapshotTable(spark, f"{new_state_dir(spark, 'restore')}/catalog", POLICIES)
    sid = table.write(A.latest_batch_policies(w.audit()))
    return table.read(sid)


def policy_statements(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """DROP and CREATE statements of a sync, also written as a text export."""
    w = Warehouse(spark, base_dir)
    rules = w.rules(version)
    stmts = C.statements(w.catalog(), rules, compile_policies(rules, w.targets()))
    out = f"{new_state_dir(spark, 'statements')}/statements"
    stmts.write.parquet(out)
    written = spark.read.parquet(out)
    written.select("statement").write.text(f"{out}_sql")
    return written


def rule_table_replace(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Create the rule table if missing and replace its contents with one version."""
    w = Warehouse(spark, base_dir)
    table = SnapshotTable(spark, f"{new_state_dir(spark, 'rules')}/rules", RULES)
    table.create_if_missing()
    table.write(w.rules(version).select("rule_seq", *RULE_TEXT))
    return table.read()
