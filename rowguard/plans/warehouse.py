"""Resolve warehouse tables, protected tables and defaults for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.schemas import POLICIES
from rowguard.session import ensure_utc
from rowguard.sources.tables import read_audit, read_rules, read_table, try_read_table

# The accounting ledger, the largest protected table.
LEDGER = ("core-finanzas-prod", "contabilidad", "ledger_entries")
# Shared demo tables protected under the ``demo.tpch`` prefix.
DEMO_CUSTOMER = ("demo", "tpch", "customer")
DEMO_ORDERS = ("demo", "tpch", "orders")
DEMO_PART = ("demo", "tpch", "part")
# The BI service account that reads most protected tables.
BI_READER = "svc-bi-lector@corp.example"


# Threads that build per-table plans at once (analysis runs on the driver).
PLANNING_THREADS = 8


def plan_each(items: Sequence, build: Callable) -> list:
    """``[build(x) for x in items]``, built concurrently, in the order of ``items``.

    Per-table jobs spend most of their driver time analysing each table's
    filters; the analyses are independent, and each Python thread talks to
    its own JVM thread, so they overlap. Only plans are built here; nothing
    is executed.
    """
    if len(items) <= 1:
        return [build(x) for x in items]
    with ThreadPoolExecutor(min(PLANNING_THREADS, len(items))) as pool:
        return list(pool.map(build, items))


class Warehouse:
    """The tables of one deployment, stored as ``<base_dir>/<name>.parquet``.

    Filters and day boundaries are defined in UTC, so the session's time
    zone is set to UTC when a warehouse is opened.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def rules(self, version: int | None = None) -> DataFrame:
        return read_rules(self.spark, self.base_dir, version)

    def all_rules(self) -> DataFrame:
        return self.table("access_rules")

    def targets(self) -> DataFrame:
        return self.table("target_tables")

    def catalog(self) -> DataFrame:
        df = try_read_table(self.spark, self.base_dir, "policy_catalog")
        return df if df is not None else self.spark.createDataFrame([], POLICIES)

    def audit(self) -> DataFrame:
        return read_audit(self.spark, self.base_dir)

    def location(self, key: tuple[str, str, str]) -> str | None:
        """Where a protected table's data lives, from the target catalog."""
        p, d, t = key
        rows = (
            self.targets()
            .where((F.col("proyecto") == p) & (F.col("dataset") == d) & (F.col("tabla") == t))
            .select("location")
            .where(F.col("location").isNotNull())
            .distinct()
            .collect()
        )
        if len(rows) > 1:
            raise ValueError(f"{p}.{d}.{t} has several locations: {sorted(r['location'] for r in rows)}")
        return rows[0]["location"] if rows else None

    def read_location(self, location: str | None) -> DataFrame | None:
        """The data at a location, or None when it is not available."""
        if location is None:
            return None
        return try_read_table(self.spark, self.base_dir, location)

    def protected_tables(self) -> tuple[dict, dict]:
        """({table: {grantee: [filters]}}, {table: location}) for every table with a policy.

        One metadata query (catalog joined to the target catalog) instead of a
        round trip per table; its size is bounded by the policy catalog.
        """
        cat = self.catalog().select("proyecto", "dataset", "tabla", "usuario", "condiciones").distinct()
        locs = self.targets().select("proyecto", "dataset", "tabla", "location").where(F.col("location").isNotNull())
        rows = cat.join(locs, ["proyecto", "dataset", "tabla"], "left").collect()
        grants: dict = {}
        where: dict = {}
        for r in rows:
            key = (r["proyecto"], r["dataset"], r["tabla"])
            texts = grants.setdefault(key, {}).setdefault(r["usuario"], [])
            if r["condiciones"] is not None and r["condiciones"] not in texts:
                texts.append(r["condiciones"])
            if r["location"] is not None:
                if where.setdefault(key, r["location"]) != r["location"]:
                    raise ValueError(f"{'.'.join(key)} has several locations: {sorted([where[key], r['location']])}")
        for g in grants.values():
            for texts in g.values():
                texts.sort()
        return grants, where

    def data(self, key: tuple[str, str, str]) -> DataFrame | None:
        """The data of a protected table, or None when it is not available."""
        return self.read_location(self.location(key))

    def require(self, key: tuple[str, str, str]) -> DataFrame:
        df = self.data(key)
        if df is None:
            raise FileNotFoundError(f"no data for {'.'.join(key)}")
        return df
