"""Synchronise one rule version with the policy catalog, the audit log and the change report.

Order of work, all as Spark jobs:

1. compile the rules into one filter per (table, grantee);
2. validate every atom against the target table's columns and quarantine
   policies holding a flagged atom, before anything is written;
3. stage the compiled policies in the run's journal folder (this also cuts
   the lineage for the later steps);
4. revoke every catalog policy on the tables the rules name and install the
   compiled ones as a new catalog snapshot;
5. append the policies as batch N (largest + 1) to the audit log;
6. pair batch N with batch N-1 and replace the change report when it has
   rows.

A run with nothing compiled still revokes, but writes no batch and no
report. Each finished step leaves a marker in the journal, so a run stopped
at any step and started again with the same ``run_id`` skips what is done
and ends in the same state as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowguard.operators import audit as A
from rowguard.operators import catalog as C
from rowguard.operators.compile import POLICY_COLUMNS, compile_policies
from rowguard.operators.rules import atom_validation, rule_issues, target_keys, with_grantee
from rowguard.schemas import CATALOG, CHANGES, KEY3, KEY4, POLICIES, RULES
from rowguard.session import ensure_utc
from rowguard.sources.store import AuditLog, SnapshotTable, exists, read_text, write_text

COMPILED = StructType([f for f in POLICIES.fields] + [StructField("hash_id", StringType())])
QUARANTINE = StructType(
    [StructField(c, StringType()) for c in KEY4]
    + [StructField("rule_seq", LongType()), StructField("pair", LongType()), StructField("reason", StringType()),
       StructField("atom", StringType())]
)


class RuleIssuesFound(ValueError):
    """Raised by a strict sync when rule rows would be skipped or weakened silently."""


class SyncStopped(RuntimeError):
    """Raised when a run is told to stop after a step (used to exercise restarts)."""


@dataclass
class SyncState:
    """Where one deployment keeps its catalog, audit log, change report and run journal.

    ``installed`` and ``log`` are the catalog and audit log that it starts from,
    if any. They are read in place: the first run writes a whole new catalog, and
    each run writes its own batch alone.
    """

    spark: SparkSession
    root: str
    installed: DataFrame | None = None
    log: DataFrame | None = None

    @property
    def catalog(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/catalog", CATALOG)

    @property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, f"{self.root}/audit", self.log)

    @property
    def report(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/changes", CHANGES)

    @property
    def quarantine(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/quarantine", QUARANTINE)

    @property
    def rules(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/rules", RULES)

    def journal(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def policies(self, snapshot: int | None = None) -> DataFrame:
        """The installed policies: the latest or a given catalog snapshot; 0 is the catalog started from."""
        snapshot = (self.catalog.latest_id() or 0) if snapshot is None else snapshot
        if snapshot:
            return self.catalog.read(snapshot)
        if self.installed is None:
            return self.spark.createDataFrame([], CATALOG)
        times = [F.col(c) if c in self.installed.columns else F.lit(None).cast("timestamp").alias(c)
                 for c in ("creation_time", "last_modified_time")]
        return self.installed.select(*POLICIES.names, *times)


@dataclass
class SyncResult:
    batch_id: int | None
    report: DataFrame
    revoked: DataFrame
    quarantined: DataFrame


def run_id_for(run_ts: dt.datetime, label: str = "") -> str:
    """A run identifier stable for one (run time, label) pair."""
    return hashlib.sha256(f"{run_ts.isoformat()}|{label}".encode()).hexdigest()[:16]


def rows_fingerprint(rows: DataFrame) -> str:
    """A text that differs when the rows do, whatever their order."""
    total = F.sum(F.xxhash64(*[F.col(c) for c in rows.columns]).cast("decimal(20,0)"))
    return "|".join(map(str, rows.agg(F.count(F.lit(1)), total).first()))


def _marker(state: SyncState, run_id: str, step: str) -> str:
    return f"{state.journal(run_id)}/{step}.done"


def _done(state: SyncState, run_id: str, step: str) -> bool:
    return exists(state.spark, _marker(state, run_id, step))


def _mark(state: SyncState, run_id: str, step: str, value: int) -> None:
    """Record a finished step (and its value) as a small marker file."""
    write_text(state.spark, _marker(state, run_id, step), str(int(value)))


def _marked(state: SyncState, run_id: str, step: str) -> int:
    return int(read_text(state.spark, _marker(state, run_id, step)))


def quarantined_atoms(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Flagged atoms joined to the (table, grantee) of their rule row."""
    flagged = atom_validation(rules, targets)
    keys = with_grantee(rules).select(
        "rule_seq", F.col("Proyecto").alias("proyecto"), F.col("Dataset").alias("dataset"),
        F.col("Tabla").alias("tabla"), "usuario",
    )
    return flagged.join(keys, "rule_seq").select(*KEY4, "rule_seq", F.col("pair").cast("long"), "reason", "atom")


def compile_valid(
    rules: DataFrame, targets: DataFrame, hash_mode: str = "filter", validate: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(compiled policies without quarantined ones, quarantined atoms)."""
    compiled = compile_policies(rules, targets, hash_mode=hash_mode)
    if not validate:
        return compiled, rules.sparkSession.createDataFrame([], QUARANTINE)
    bad = quarantined_atoms(rules, targets)
    good = compiled.join(bad.select(*KEY4).distinct(), KEY4, "left_anti")
    return good, bad


def sync(
    state: SyncState,
    rules: DataFrame,
    targets: DataFrame,
    run_ts: dt.datetime | None = None,
    *,
    hash_mode: str = "filter",
    key: str = "table_hash",
    audit_status: bool = True,
    write_report: bool = True,
    validate: bool = True,
    strict: bool = False,
    run_id: str | None = None,
    stop_after: str | None = None,
    scope: str = "listed",
) -> SyncResult:
    """Synchronise ``rules`` (one version) into ``state``; see the module docstring.

    hash_mode / key / audit_status select the variant: the default request
    variant fingerprints the whole filter, writes estado and pairs on
    (tabla, hash_id); the daily variant uses ``hash_mode="last_row"``,
    ``audit_status=False`` and ``key="hash"``.

    scope: ``"listed"`` revokes policies only on tables the rules name (a
    table dropped from the rules keeps its policies); ``"all"`` revokes
    every installed policy, so the catalog holds exactly the compiled ones.
    run_id: names the run, so that one that stopped can be resumed. By default
    it follows from the run time, rules, targets and options; change any of them
    and it is another run.
    strict: fail before any write when ``rule_issues`` reports anything.
    """
    if scope not in ("listed", "all"):
        raise ValueError(f"unknown scope {scope!r}")
    spark = state.spark
    ensure_utc(spark)
    run_ts = run_ts or A.now_utc()
    if run_id is None:
        options = (hash_mode, key, audit_status, write_report, validate, scope)
        run_id = run_id_for(run_ts, f"{rows_fingerprint(rules)}|{rows_fingerprint(targets)}|{options}")
    journal = state.journal(run_id)

    if strict:
        issues = rule_issues(rules, targets)
        if not issues.isEmpty():
            raise RuleIssuesFound(f"rule rows with issues, e.g. {issues.limit(5).collect()}")

    # 1-3: compile, validate, stage.
    # Each attempt stages into its own folder; the marker names the one that finished.
    if not _done(state, run_id, "policies"):
        attempt = uuid.uuid4().int % (1 << 62)
        good, bad = compile_valid(rules, targets, hash_mode=hash_mode, validate=validate)
        good.select(*POLICY_COLUMNS).write.parquet(f"{journal}/attempt={attempt}/policies")
        bad.write.parquet(f"{journal}/attempt={attempt}/quarantine")
        _mark(state, run_id, "policies", attempt)
    staged = f"{journal}/attempt={_marked(state, run_id, 'policies')}"
    policies = spark.read.schema(COMPILED).parquet(f"{staged}/policies")
    quarantined = spark.read.schema(QUARANTINE).parquet(f"{staged}/quarantine")
    if stop_after == "compile":
        raise SyncStopped("compile")
    return _install(
        state, run_id, rules if scope == "listed" else None, policies, quarantined, run_ts,
        key=key, audit_status=audit_status, write_report=write_report, stop_after=stop_after,
    )


def _install(
    state: SyncState,
    run_id: str,
    named: DataFrame | None,
    policies: DataFrame,
    quarantined: DataFrame,
    run_ts: dt.datetime,
    *,
    key: str = "table_hash",
    audit_status: bool = True,
    write_report: bool = True,
    stop_after: str | None = None,
) -> SyncResult:
    """Steps 4 to 6: put staged policies in place of those on the ``named`` tables (None: on all), and record them."""
    spark = state.spark

    def stop(step: str) -> None:
        if stop_after == step:
            raise SyncStopped(step)

    # 4: revoke and install as one new catalog snapshot. The snapshot the run
    # starts from is recorded first, so a restart rebuilds from the same one.
    if not _done(state, run_id, "catalog_base"):
        _mark(state, run_id, "catalog_base", state.catalog.latest_id() or 0)
    base = _marked(state, run_id, "catalog_base")
    before = state.policies(base)
    if not _done(state, run_id, "catalog"):
        kept = before.limit(0) if named is None else C.kept_policies(before, named)
        sid = state.catalog.write(C.install(kept, policies, A.ts_literal(run_ts)))
        state.quarantine.write(quarantined)
        _mark(state, run_id, "catalog", sid)
    revoked = before.select(*POLICIES.names) if named is None else C.revoked_policies(before, named)
    stop("catalog")

    if policies.isEmpty():
        empty = spark.createDataFrame([], CHANGES)
        return SyncResult(None, empty, revoked, quarantined)

    # 5: append batch N, recording N first so a restart reuses it.
    if not _done(state, run_id, "batch"):
        _mark(state, run_id, "batch", state.audit.next_batch())
    batch = _marked(state, run_id, "batch")
    if not _done(state, run_id, "audit"):
        rows = A.audit_rows(policies, batch, run_ts, status=audit_status)
        if batch in state.audit.batches():
            # A stopped write may have left an empty folder or some of the rows.
            there = state.audit.read().where(F.col("batch_id") == batch)
            rows = rows.join(there.select(*KEY4), KEY4, "left_anti")
        state.audit.append(rows)
        _mark(state, run_id, "audit", batch)
    stop("audit")

    # 6: change report of batch N against N-1. Once written, the stored
    # snapshot (recorded in the journal) is what the run returns.
    report = A.diff_batches(state.audit.read(), batch, run_ts, key=key)
    if write_report:
        if not _done(state, run_id, "report"):
            replaced = state.report.replace_if_rows(report)
            _mark(state, run_id, "report", state.report.latest_id() if replaced else 0)
        written = _marked(state, run_id, "report")
        if written:
            report = state.report.read(written)
    return SyncResult(batch, report, revoked, quarantined)


def roll_back(
    state: SyncState,
    targets: DataFrame,
    run: int | None = None,
    run_ts: dt.datetime | None = None,
    run_id: str | None = None,
) -> SyncResult:
    """Reinstall the policies of an earlier run as a new batch, after a wrong sync.

    Runs are numbered as in a repaired audit log; the default is the last but
    one. Its policies on tables that still exist take the place of all policies
    on the tables that it or the latest batch names. A run that does not exist,
    or has no such table, changes nothing. As with a sync, calling again with the
    same ``run_ts`` or ``run_id`` resumes a rollback that stopped.
    """
    spark = state.spark
    ensure_utc(spark)
    run_ts = run_ts or A.now_utc()
    run_id = run_id or run_id_for(run_ts, f"rollback|{run}")
    if not _done(state, run_id, "policies"):
        attempt = uuid.uuid4().int % (1 << 62)
        staged = f"{state.journal(run_id)}/attempt={attempt}"
        audit = state.audit.read()
        earlier = A.policies_of_run(audit, run)
        named = earlier.select(*KEY3).unionByName(A.latest_batch_policies(audit).select(*KEY3)).distinct()
        earlier.join(target_keys(targets), KEY3, "left_semi").select(*POLICY_COLUMNS).write.parquet(f"{staged}/policies")
        named.write.parquet(f"{staged}/named")
        _mark(state, run_id, "policies", attempt)
    staged = f"{state.journal(run_id)}/attempt={_marked(state, run_id, 'policies')}"
    policies = spark.read.schema(COMPILED).parquet(f"{staged}/policies")
    nothing = spark.createDataFrame([], QUARANTINE)
    if policies.isEmpty():
        return SyncResult(None, spark.createDataFrame([], CHANGES), spark.createDataFrame([], POLICIES), nothing)
    return _install(state, run_id, spark.read.parquet(f"{staged}/named"), policies, nothing, run_ts)
