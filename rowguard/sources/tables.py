"""Read the warehouse tables a job works on, by name, from one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.schemas import AUDIT, AUDIT_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def try_read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table, or None when its data files do not exist."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_rules(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The loaded rule table, optionally one version of it.

    ``version=None`` takes the latest version present, which is the rule set
    a sync installs now.
    """
    rules = read_table(spark, base_dir, "access_rules")
    if "version" not in rules.columns:
        return rules
    if version is None:
        version = latest_version(rules)
    return rules.where(F.col("version") == F.lit(version)).drop("version")


def latest_version(rules: DataFrame) -> int:
    """Largest rule version (one scalar to the driver)."""
    v = rules.agg(F.max("version")).first()[0]
    return int(v) if v is not None else 1


def conform_audit(audit: DataFrame) -> DataFrame:
    """Give an audit log the ten audit columns, in order.

    Older logs lack ``estado``; it is added as NULL.
    """
    cols = []
    for field in AUDIT.fields:
        if field.name in audit.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return audit.select(*cols)


def read_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit log, or an empty log when it does not exist."""
    df = try_read_table(spark, base_dir, "audit_log")
    if df is None:
        return spark.createDataFrame([], AUDIT)
    return conform_audit(df).select(*AUDIT_COLUMNS)
