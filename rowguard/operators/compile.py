"""Compile rule rows into one named, fingerprinted row filter per (table, grantee).

    atom    = Dimension_i + " " + Condicion_i     (both non-null)
    clause  = "(" + atoms joined by " AND " + ")"  (rows with atoms)
    filter  = clauses in rule order joined by " OR "
    name    = sanitize("rls_" + proyecto + "_" + dataset + "_" + tabla + "_" + usuario)
    hash_id = sha256(proyecto|dataset|usuario|filter)

The whole compile is one shuffle: rows are filtered and enriched in a narrow
stage, semi-joined with the (broadcastable) table catalog, and aggregated
per policy key with an order-preserving string aggregate that combines
partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions import fingerprint, python_list_text
from rowguard.operators.rules import (
    complete_key,
    policy_name_of,
    rules_existing_tables,
    with_clauses,
    with_grantee,
)
from rowguard.schemas import KEY4

POLICY_COLUMNS = KEY4 + ["policy_name", "condiciones", "hash_id"]


def _order_sql(order_cols: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in order_cols)


def compile_policies(
    rules: DataFrame,
    targets: DataFrame | None,
    hash_mode: str = "filter",
    raw_grouping: bool = False,
    order_cols: Sequence[str] = ("rule_seq",),
    with_stats: bool = False,
) -> DataFrame:
    """One row per (proyecto, dataset, tabla, usuario) that has at least one clause.

    hash_mode: ``"filter"`` fingerprints the whole filter; ``"last_row"``
    fingerprints the Python list text of the atoms of the group's last rule
    row (by ``order_cols``), as older audit logs did.

    raw_grouping: group by the raw Usuario spelling and prefix afterwards,
    so ``a@x`` and ``user:a@x`` give two policies with one name (the raw
    spelling is returned as ``raw_usuario``).

    targets: the catalog of existing tables; None skips the existence check.

    with_stats adds ``clauses`` (rule rows with atoms) and ``chars``.
    """
    if targets is not None:
        r = rules_existing_tables(rules, targets)
    else:
        r = complete_key(rules)
    r = with_clauses(with_grantee(r))
    keys = [F.col("Proyecto").alias("proyecto"), F.col("Dataset").alias("dataset"), F.col("Tabla").alias("tabla")]
    keys += [F.col("raw_usuario"), F.col("usuario")] if raw_grouping else [F.col("usuario")]
    order = _order_sql(order_cols)
    aggs = [
        F.expr(f"listagg(clause, ' OR ') WITHIN GROUP (ORDER BY {order})").alias("condiciones"),
        F.count("clause").alias("clauses"),
    ]
    if hash_mode == "last_row":
        ordering = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
        aggs.append(F.max_by("atoms", ordering).alias("_last_atoms"))
    elif hash_mode != "filter":
        raise ValueError(f"unknown hash_mode {hash_mode!r}")
    grouped = r.groupBy(*keys).agg(*aggs).where(F.col("condiciones").isNotNull())
    hashed_text = F.col("condiciones") if hash_mode == "filter" else python_list_text(F.col("_last_atoms"))
    out = grouped.select(
        "proyecto", "dataset", "tabla",
        *(["raw_usuario"] if raw_grouping else []),
        "usuario",
        policy_name_of(F.col("proyecto"), F.col("dataset"), F.col("tabla"), F.col("usuario")).alias("policy_name"),
        "condiciones",
        fingerprint("proyecto", "dataset", "usuario", hashed_text).alias("hash_id"),
        *(["clauses", F.length("condiciones").cast("long").alias("chars")] if with_stats else []),
    )
    return out


def policy_names(rules: DataFrame) -> DataFrame:
    """Policy identifier of every (table, grantee) a rule version names."""
    r = with_grantee(complete_key(rules))
    return (
        r.select(
            F.col("Proyecto").alias("proyecto"), F.col("Dataset").alias("dataset"), F.col("Tabla").alias("tabla"), "usuario"
        )
        .distinct()
        .withColumn("policy_name", policy_name_of(F.col("proyecto"), F.col("dataset"), F.col("tabla"), F.col("usuario")))
    )


def policy_name_collisions(compiled: DataFrame) -> DataFrame:
    """(table, policy_name) keys shared by two or more different grantees."""
    return (
        compiled.groupBy("proyecto", "dataset", "tabla", "policy_name")
        .agg(F.array_sort(F.collect_set("usuario")).alias("grantees"))
        .where(F.size("grantees") >= 2)
        .select(
            "proyecto", "dataset", "tabla", "policy_name",
            F.size("grantees").cast("long").alias("ngrantees"), "grantees",
        )
    )


def policy_hash(policies: DataFrame) -> DataFrame:
    """Fingerprint of each installed policy's filter."""
    return policies.select(
        "proyecto", "dataset", "tabla", "policy_name",
        fingerprint("proyecto", "dataset", "usuario", "condiciones").alias("hash_id"),
    )


def table_access_summary(compiled_with_stats: DataFrame) -> DataFrame:
    """Per protected table: compiled grantees, clauses and the longest filter."""
    return compiled_with_stats.groupBy("proyecto", "dataset", "tabla").agg(
        F.count(F.lit(1)).alias("grantees"),
        F.sum("clauses").cast("long").alias("clauses"),
        F.max("chars").cast("long").alias("longest"),
    )


def widest_policies(compiled_with_stats: DataFrame, n: int = 20) -> DataFrame:
    """The n policies with the most clauses (a top-k report).

    Ties: more characters first, then the key ascending. ``orderBy`` +
    ``limit`` plans as a TakeOrderedAndProject: each partition keeps its own
    top n and only those reach the final merge.
    """
    top = compiled_with_stats.orderBy(
        F.col("clauses").desc(), F.col("chars").desc(),
        F.col("proyecto").asc(), F.col("dataset").asc(), F.col("tabla").asc(), F.col("usuario").asc(),
    ).limit(n)
    # Ranks 1..n over the at most n rows that survived the limit.
    w = Window.orderBy(
        F.col("clauses").desc(), F.col("chars").desc(),
        F.col("proyecto").asc(), F.col("dataset").asc(), F.col("tabla").asc(), F.col("usuario").asc(),
    )
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "proyecto", "dataset", "tabla", "usuario",
        F.col("clauses").cast("long").alias("clauses"), F.col("chars").cast("long").alias("chars"),
    )
