"""Jobs over the audit log: batch numbers, snapshots, statuses, change reports and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators import audit as A
from rowguard.operators import catalog as C
from rowguard.operators.compile import compile_policies
from rowguard.plans.warehouse import Warehouse

# Default instant for ``audit_as_of``.
DEFAULT_AS_OF = dt.datetime(2026, 7, 22, 12, 0, 0, tzinfo=dt.timezone.utc)


def audit_next_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch number the next run writes."""
    return A.next_batch(Warehouse(spark, base_dir).audit())


def audit_compare_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two batch numbers the change report compares."""
    return A.compare_batches(Warehouse(spark, base_dir).audit())


def audit_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, policies and time span of every audit batch."""
    return A.batch_counts(Warehouse(spark, base_dir).audit())


def batch_snapshot(spark: SparkSession, base_dir: str, batch: int | None = None) -> DataFrame:
    """One batch (default: the largest) with the seven compared columns."""
    audit = Warehouse(spark, base_dir).audit()
    b = A.max_batch(audit) if batch is None else batch
    return A.batch_snapshot(audit, -1 if b is None else b)


def audit_rows(
    spark: SparkSession, base_dir: str, version: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Audit rows a sync of one rule version would append as the next batch."""
    w = Warehouse(spark, base_dir)
    policies = compile_policies(w.rules(version), w.targets())
    return A.audit_rows(policies, A.next_batch_id(w.audit()), run_ts or A.now_utc())


def changes_for_batch(
    spark: SparkSession, base_dir: str, batch: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Change report of one batch (default: the largest) against the number below it."""
    audit = Warehouse(spark, base_dir).audit()
    b = A.max_batch(audit) if batch is None else batch
    if b is None:
        return A.change_detection(audit, run_ts or A.now_utc())
    return A.diff_batches(audit, b, run_ts or A.now_utc())


def changes_hash_only(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Change report of the two latest batch numbers paired on the fingerprint alone."""
    return A.change_detection(Warehouse(spark, base_dir).audit(), run_ts or A.now_utc(), key="hash")


def changes_first_batch(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Batch 1 reported with nothing before it: every policy is new."""
    return A.changes_first_batch(Warehouse(spark, base_dir).audit(), run_ts or A.now_utc())


def audit_status_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit row with estado derived from the latest batch."""
    return A.with_status(Warehouse(spark, base_dir).audit())


def audit_hash_verify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, rows whose fingerprint matches their own filter and rows that do not."""
    return A.hash_verify(Warehouse(spark, base_dir).audit())


def audit_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows appended more than once."""
    return A.duplicate_rows(Warehouse(spark, base_dir).audit())


def audit_batch_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, reused, out-of-order and repeated-row batches."""
    return A.batch_anomalies(Warehouse(spark, base_dir).audit())


def audit_policy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each policy's life across batches: first, last, filters and edits."""
    return A.policy_history(Warehouse(spark, base_dir).audit())


def audit_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Which filter governed each grantee's access to each table at ``instant``."""
    return A.as_of(Warehouse(spark, base_dir).audit(), instant)


def policy_churn_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, removed and unchanged policy counts of every batch."""
    return A.churn_by_batch(Warehouse(spark, base_dir).audit())


def catalog_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installed policies against the latest audit batch."""
    w = Warehouse(spark, base_dir)
    return C.catalog_drift(w.catalog(), A.latest_batch_policies(w.audit()))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Used by the test suite.

AUDIT_NEXT_BATCH_SQL = "SELECT coalesce(max(batch_id), 0) + 1 AS next_batch FROM audit_log"

AUDIT_COMPARE_BATCHES_SQL = """
SELECT max(batch_id) AS batch_actual, max(batch_id) - 1 AS batch_anterior FROM audit_log HAVING max(batch_id) IS NOT NULL
"""

AUDIT_BATCH_COUNTS_SQL = """
SELECT batch_id, count(*) AS nrows, count(DISTINCT (proyecto, dataset, tabla, usuario)) AS npolicies,
       min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM audit_log GROUP BY batch_id
"""

BATCH_SNAPSHOT_SQL = """
SELECT hash_id, proyecto, dataset, tabla, usuario, policy_name, condiciones
FROM audit_log WHERE batch_id = (SELECT max(batch_id) FROM audit_log)
"""

AUDIT_STATUS_REFRESH_SQL = """
SELECT proyecto, dataset, tabla, usuario, policy_name, condiciones, fecha, batch_id, hash_id,
       CASE WHEN batch_id = (SELECT max(batch_id) FROM audit_log) THEN 'VIGENTE' ELSE 'DEPRECADO' END AS estado
FROM audit_log
"""

AUDIT_HASH_VERIFY_SQL = """
SELECT batch_id, count(*) AS rows,
       sum(CASE WHEN hash_id = sha256(proyecto || '|' || dataset || '|' || usuario || '|' || condiciones) THEN 1 ELSE 0 END) AS matching,
       count(*) - sum(CASE WHEN hash_id = sha256(proyecto || '|' || dataset || '|' || usuario || '|' || condiciones) THEN 1 ELSE 0 END) AS mismatching
FROM audit_log GROUP BY batch_id
"""

AUDIT_DUPLICATE_ROWS_SQL = """
SELECT batch_id, proyecto, dataset, tabla, usuario, policy_name, fecha, count(*) AS copies
FROM audit_log
GROUP BY proyecto, dataset, tabla, usuario, policy_name, condiciones, fecha, batch_id, hash_id, estado
HAVING count(*) >= 2
"""

AUDIT_BATCH_ANOMALIES_SQL = """
WITH s AS (SELECT batch_id, min(fecha) AS lo, max(fecha) AS hi FROM audit_log GROUP BY batch_id)
SELECT n.batch_id, 'gap' AS anomaly
FROM (SELECT unnest(range(1, (SELECT max(batch_id) FROM audit_log) + 1)) AS batch_id) n
WHERE n.batch_id NOT IN (SELECT batch_id FROM s)
UNION ALL
SELECT batch_id, 'reused' FROM s WHERE hi > lo + INTERVAL 12 HOUR
UNION ALL
SELECT a.batch_id, 'out_of_order' FROM s a WHERE EXISTS (SELECT 1 FROM s b WHERE b.batch_id > a.batch_id AND a.hi > b.lo)
UNION ALL
SELECT DISTINCT batch_id, 'repeated_rows' FROM (
  SELECT batch_id FROM audit_log
  GROUP BY proyecto, dataset, tabla, usuario, policy_name, condiciones, fecha, batch_id, hash_id, estado HAVING count(*) >= 2)
"""

AUDIT_POLICY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT proyecto, dataset, tabla, usuario, batch_id, condiciones FROM audit_log),
b AS (SELECT proyecto, dataset, tabla, usuario, batch_id, list_sort(list(condiciones)) AS fs
      FROM d GROUP BY proyecto, dataset, tabla, usuario, batch_id),
e AS (SELECT *, lag(fs) OVER (PARTITION BY proyecto, dataset, tabla, usuario ORDER BY batch_id) AS prev FROM b)
SELECT e.proyecto, e.dataset, e.tabla, e.usuario, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(*) AS batches,
       (SELECT count(DISTINCT condiciones) FROM d WHERE d.proyecto = e.proyecto AND d.dataset = e.dataset
          AND d.tabla = e.tabla AND d.usuario = e.usuario) AS filters,
       sum(CASE WHEN prev IS NOT NULL AND prev <> fs THEN 1 ELSE 0 END) AS edits,
       max(batch_id) = (SELECT max(batch_id) FROM audit_log) AS current
FROM e GROUP BY e.proyecto, e.dataset, e.tabla, e.usuario
"""

AUDIT_AS_OF_SQL = """
WITH s AS (SELECT batch_id, max(fecha) AS hi FROM audit_log GROUP BY batch_id
           HAVING max(fecha) <= TIMESTAMPTZ '2026-07-22 12:00:00+00'),
pick AS (SELECT batch_id FROM s ORDER BY hi DESC, batch_id DESC LIMIT 1)
SELECT DISTINCT proyecto, dataset, tabla, usuario, condiciones, batch_id FROM audit_log
WHERE batch_id IN (SELECT batch_id FROM pick) AND fecha <= TIMESTAMPTZ '2026-07-22 12:00:00+00'
"""

POLICY_CHURN_BY_BATCH_SQL = """
WITH cur AS (SELECT batch_id AS b, tabla, hash_id FROM audit_log),
prev AS (SELECT batch_id + 1 AS b, tabla, hash_id FROM audit_log),
j AS (
  SELECT coalesce(c.b, p.b) AS batch_id,
         CASE WHEN c.b IS NULL THEN 'ELIMINADA' WHEN p.b IS NULL THEN 'NUEVA' ELSE 'EXISTENTE' END AS estado
  FROM cur c FULL OUTER JOIN prev p ON c.b = p.b AND c.tabla = p.tabla AND c.hash_id = p.hash_id)
SELECT batch_id, estado, count(*) AS n FROM j
WHERE batch_id IN (SELECT DISTINCT batch_id FROM audit_log) GROUP BY batch_id, estado
"""

# Distinct audited rows of the largest batch.
LATEST_AUDITED_SQL = """
SELECT DISTINCT proyecto, dataset, tabla, usuario, policy_name, condiciones FROM audit_log
WHERE batch_id = (SELECT max(batch_id) FROM audit_log)
"""

POLICY_CATALOG_RESTORE_SQL = LATEST_AUDITED_SQL

CATALOG_DRIFT_SQL = f"""
SELECT coalesce(c.proyecto, a.proyecto) AS proyecto, coalesce(c.dataset, a.dataset) AS dataset,
       coalesce(c.tabla, a.tabla) AS tabla, coalesce(c.policy_name, a.policy_name) AS policy_name,
       CASE WHEN a.policy_name IS NULL THEN 'not_audited' WHEN c.policy_name IS NULL THEN 'not_installed'
            WHEN c.usuario IS DISTINCT FROM a.usuario THEN 'grantee_differs' ELSE 'filter_differs' END AS drift,
       c.condiciones AS catalog_condiciones, a.condiciones AS audit_condiciones
FROM policy_catalog c
FULL OUTER JOIN ({LATEST_AUDITED_SQL}) a
  ON c.proyecto = a.proyecto AND c.dataset = a.dataset AND c.tabla = a.tabla AND c.policy_name = a.policy_name
WHERE a.policy_name IS NULL OR c.policy_name IS NULL
   OR c.usuario IS DISTINCT FROM a.usuario OR c.condiciones IS DISTINCT FROM a.condiciones
"""


def policy_catalog_restore_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policies a catalog rebuilt from the latest audit batch holds (without writing it)."""
    return A.latest_batch_policies(Warehouse(spark, base_dir).audit())
