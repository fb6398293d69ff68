"""Durable job state on a shared file system, without a transactional table format.

* ``SnapshotTable``: a table replaced as a whole (policy catalog, rule table,
  change report). Each write goes to a new numbered folder ``snap=<n>``
  and readers take the highest complete one (with ``_SUCCESS``), so a job
  never overwrites what it is reading and a failed write is never seen.
* ``AuditLog``: an append-only log partitioned by ``batch_id``. Appends add
  a partition folder and never rewrite earlier batches; reading one batch
  prunes to its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowguard.schemas import AUDIT, AUDIT_COLUMNS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` ([] when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a journal marker) through the cluster file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


class SnapshotTable:
    """A whole-table-replace table kept as numbered snapshot folders."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folders(self) -> list[int]:
        return sorted(int(n[5:]) for n in list_dirs(self.spark, self.root) if n.startswith("snap=") and n[5:].isdigit())

    def snapshot_ids(self) -> list[int]:
        """Numbers of the complete snapshots (written to the end, with ``_SUCCESS``)."""
        return [i for i in self._folders() if exists(self.spark, f"{self.root}/snap={i}/_SUCCESS")]

    def latest_id(self) -> int | None:
        ids = self.snapshot_ids()
        return ids[-1] if ids else None

    def exists(self) -> bool:
        return self.latest_id() is not None

    def create_if_missing(self) -> None:
        """Write an empty snapshot with the declared schema when none exists."""
        if not self.exists():
            self.write(self.spark.createDataFrame([], self.schema))

    def read(self, snapshot: int | None = None) -> DataFrame:
        """The latest (or a given) snapshot; an empty frame when there is none."""
        sid = self.latest_id() if snapshot is None else snapshot
        if sid is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snap={sid}")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number.

        The number is above every folder present, complete or left behind by
        a failed write, so nothing existing is ever replaced.
        """
        folders = self._folders()
        sid = (folders[-1] if folders else 0) + 1
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(f"{self.root}/snap={sid}")
        return sid

    def replace_if_rows(self, df: DataFrame) -> bool:
        """Create the table if missing; replace its contents with ``df`` only when it has rows.

        True when replaced.
        """
        if df.isEmpty():
            self.create_if_missing()
            return False
        self.write(df)
        return True


class AuditLog:
    """Append-only audit log partitioned by ``batch_id``.

    ``before`` is an older log that this one continues. It is read where it is, never copied.
    """

    def __init__(self, spark: SparkSession, root: str, before: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.before = before

    def exists(self) -> bool:
        return any(n.startswith("batch_id=") for n in list_dirs(self.spark, self.root))

    def read(self) -> DataFrame:
        parts = [] if self.before is None else [self.before.select(*AUDIT_COLUMNS)]
        if self.exists():
            parts.append(self.spark.read.schema(AUDIT).parquet(self.root).select(*AUDIT_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], AUDIT)
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def append(self, rows: DataFrame) -> None:
        """Add rows; earlier batch folders are never rewritten."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT.fields]
        rows.select(*cols).write.mode("append").partitionBy("batch_id").parquet(self.root)

    def batches(self) -> list[int]:
        """Batch numbers written here, from the folder names alone."""
        out = []
        for n in list_dirs(self.spark, self.root):
            if n.startswith("batch_id=") and n[9:].lstrip("-").isdigit():
                out.append(int(n[9:]))
        return sorted(out)

    def next_batch(self) -> int:
        """The number of the next batch: above all written here and in the log before."""
        own = self.batches()
        older = None if own or self.before is None else self.before.agg(F.max("batch_id")).first()[0]
        return max(own[-1:] + [older or 0]) + 1
