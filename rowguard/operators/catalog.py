"""Operators on the policy catalog: list, revoke, install, render and compare.

The catalog holds one row per installed policy (table key, grantee, name,
filter text). A sync revokes every policy on each table the new rules name,
whoever made it, and installs the compiled ones; tables the rules no longer
name keep their policies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.rules import named_tables
from rowguard.schemas import KEY3, KEY4

CATALOG_COLUMNS = KEY4 + ["policy_name", "condiciones"]


def list_policies(catalog: DataFrame, proyecto: str, dataset: str, tabla: str) -> DataFrame:
    """Policies installed on one table (exact key match), by any author."""
    return catalog.where(
        (F.col("proyecto") == proyecto) & (F.col("dataset") == dataset) & (F.col("tabla") == tabla)
    ).select("policy_name", "usuario", "condiciones")


def _mark_named(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    named = named_tables(rules).withColumn("_named", F.lit(True))
    return catalog.join(named, KEY3, "left").withColumn("_named", F.coalesce(F.col("_named"), F.lit(False)))


def _with_times(df: DataFrame) -> list:
    return [c for c in ("creation_time", "last_modified_time") if c in df.columns]


def revoke_split(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Every catalog row with ``action`` 'revoke' (its table is named by the rules) or 'keep'."""
    marked = _mark_named(catalog, rules)
    return marked.select(
        F.when(F.col("_named"), F.lit("revoke")).otherwise(F.lit("keep")).alias("action"),
        *CATALOG_COLUMNS,
    )


def kept_policies(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog rows a sync of ``rules`` keeps (tables the rules do not name), timestamps kept."""
    return _mark_named(catalog, rules).where(~F.col("_named")).select(*CATALOG_COLUMNS, *_with_times(catalog))


def revoked_policies(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog rows a sync of ``rules`` drops."""
    return _mark_named(catalog, rules).where(F.col("_named")).select(*CATALOG_COLUMNS)


def install(kept: DataFrame, compiled: DataFrame, installed_at: Column | None = None) -> DataFrame:
    """Kept rows plus compiled rows; a compiled policy replaces a kept row with its key.

    With ``installed_at`` the result also carries ``creation_time`` and
    ``last_modified_time``: kept rows keep theirs (NULL when unknown) and
    compiled rows, created or replaced now, get ``installed_at``.
    """
    new = compiled.select(*CATALOG_COLUMNS)
    if installed_at is None:
        survivors = kept.select(*CATALOG_COLUMNS).join(new.select(*KEY4), KEY4, "left_anti")
        return survivors.unionByName(new)
    times = [c for c in ("creation_time", "last_modified_time")]
    keep_cols = [F.col(c) if c in kept.columns else F.lit(None).cast("timestamp").alias(c) for c in times]
    survivors = kept.select(*CATALOG_COLUMNS, *keep_cols).join(new.select(*KEY4), KEY4, "left_anti")
    fresh = new.select(*CATALOG_COLUMNS, installed_at.alias("creation_time"), installed_at.alias("last_modified_time"))
    return survivors.unionByName(fresh)


def dry_run(catalog: DataFrame, rules: DataFrame, compiled: DataFrame) -> DataFrame:
    """'drop' rows for revoked catalog policies and 'create' rows for compiled ones."""
    drops = revoked_policies(catalog, rules).select(F.lit("drop").alias("action"), *CATALOG_COLUMNS)
    creates = compiled.select(F.lit("create").alias("action"), *CATALOG_COLUMNS)
    return drops.unionByName(creates)


def statements(catalog: DataFrame, rules: DataFrame, compiled: DataFrame) -> DataFrame:
    """DROP and CREATE statement text a sync issues, one line each.

    Compiled policies whose name collides with another grantee's on the same
    table get no create statement: one would silently replace the other.
    """
    drops = revoked_policies(catalog, rules).select(
        F.lit("drop").alias("kind"), *KEY3, "policy_name",
        F.format_string("DROP ROW ACCESS POLICY `%s` ON `%s.%s.%s`;", "policy_name", "proyecto", "dataset", "tabla").alias(
            "statement"
        ),
    )
    clashing = (
        compiled.groupBy(*KEY3, "policy_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    creatable = compiled.join(clashing, KEY3 + ["policy_name"], "left_anti")
    creates = creatable.select(
        F.lit("create").alias("kind"), *KEY3, "policy_name",
        F.format_string(
            "CREATE OR REPLACE ROW ACCESS POLICY %s ON `%s.%s.%s` GRANT TO ('%s') FILTER USING (%s);",
            "policy_name", "proyecto", "dataset", "tabla", "usuario", "condiciones",
        ).alias("statement"),
    )
    return drops.unionByName(creates)


def orphan_policies(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Generated (``rls_``) policies on tables the rules no longer name."""
    marked = _mark_named(catalog, rules)
    return marked.where(~F.col("_named") & F.col("policy_name").startswith("rls_")).select(
        *KEY4, "policy_name", "last_modified_time"
    )


def user_access_summary(catalog: DataFrame) -> DataFrame:
    """Per grantee: policies, distinct tables, distinct projects, last change."""
    return catalog.groupBy("usuario").agg(
        F.count(F.lit(1)).alias("policies"),
        F.countDistinct(*KEY3).alias("tables"),
        F.countDistinct("proyecto").alias("projects"),
        F.max("last_modified_time").alias("last_change"),
    )


def rules_vs_catalog(catalog: DataFrame, rules: DataFrame, compiled: DataFrame) -> DataFrame:
    """add / remove / change / keep per (table, grantee) for a sync of ``rules``."""
    affected = revoked_policies(catalog, rules).select(*KEY4, F.col("condiciones").alias("old_condiciones"))
    new = compiled.select(*KEY4, F.col("condiciones").alias("new_condiciones"))
    j = affected.join(new, KEY4, "full_outer")
    change = (
        F.when(F.col("old_condiciones").isNull(), F.lit("add"))
        .when(F.col("new_condiciones").isNull(), F.lit("remove"))
        .when(F.col("old_condiciones") != F.col("new_condiciones"), F.lit("change"))
        .otherwise(F.lit("keep"))
    )
    return j.select(*KEY4, change.alias("change"), "old_condiciones", "new_condiciones")


def catalog_drift(catalog: DataFrame, audited: DataFrame) -> DataFrame:
    """Catalog versus one audited batch on (table, policy_name): what is not a clean match.

    ``audited`` holds the distinct audited rows (key, usuario, condiciones).
    """
    key = KEY3 + ["policy_name"]
    cat = catalog.select(*key, F.col("usuario").alias("_cu"), F.col("condiciones").alias("catalog_condiciones"))
    aud = audited.select(*key, F.col("usuario").alias("_au"), F.col("condiciones").alias("audit_condiciones"))
    j = cat.join(aud, key, "full_outer")
    drift = (
        F.when(F.col("_au").isNull() & F.col("audit_condiciones").isNull(), F.lit("not_audited"))
        .when(F.col("_cu").isNull() & F.col("catalog_condiciones").isNull(), F.lit("not_installed"))
        .when(~F.col("_cu").eqNullSafe(F.col("_au")), F.lit("grantee_differs"))
        .when(~F.col("catalog_condiciones").eqNullSafe(F.col("audit_condiciones")), F.lit("filter_differs"))
    )
    return (
        j.withColumn("drift", drift)
        .where(F.col("drift").isNotNull())
        .select(*key, "drift", "catalog_condiciones", "audit_condiciones")
    )
