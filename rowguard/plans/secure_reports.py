"""Protected reads and reports built on them.

Filters come from the installed policy catalog (or an audit batch); the
protected table is scanned once per job and the filter runs inside the scan
stage. Re-delivered ledger rows are exact copies sharing ``entry_id``;
reports that count entries keep one row per entry_id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import access as X
from rowguard.operators import audit as A
from rowguard.operators.matching import (
    Matcher,
    access_changes,
    bits,
    distinct_values,
    matched_totals,
    ranked_values,
    shortest_filters,
)
from rowguard.operators.rules import rules_existing_tables, with_clauses, with_grantee
from rowguard.operators.value_check import value_mismatches
from rowguard.plans.sync import compile_valid
from rowguard.plans.warehouse import BI_READER, DEMO_CUSTOMER, DEMO_ORDERS, DEMO_PART, LEDGER, Warehouse, plan_each
from rowguard.session import new_state_dir
from rowguard.sources.extracts import Extracts

# A user the catalog gives no policy anywhere.
NO_ACCESS_USER = "nadie.sin.acceso@corp.example"


def secure_read(spark: SparkSession, base_dir: str, user: str = BI_READER, table=LEDGER) -> DataFrame:
    """A protected table as one user sees it."""
    w = Warehouse(spark, base_dir)
    return X.secure_read(w.require(table), w.catalog(), table, user)


def unusable_policy_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installed filters that grant nothing on tables whose data is available, with the reason.

    A filter that does not parse, names unknown columns, is not boolean or
    calls into the JVM is skipped by every protected read; this lists them
    so their owners can fix them. Analysis runs on the driver against each
    table's schema; no table data is read.
    """
    w = Warehouse(spark, base_dir)
    grants_by_table, locations = w.protected_tables()

    def check(key):
        df = w.read_location(locations.get(key))
        if df is None:
            return []
        bad = X.unusable_filters(df, [t for ts in grants_by_table[key].values() for t in ts])
        return [(*key, g, t, bad[t]) for g, ts in sorted(grants_by_table[key].items()) for t in ts if t in bad]

    out = [row for rows in plan_each(sorted(grants_by_table), check) for row in rows]
    schema = "proyecto string, dataset string, tabla string, usuario string, condiciones string, reason string"
    return spark.createDataFrame(out, schema)


def secure_read_denied(spark: SparkSession, base_dir: str, user: str = NO_ACCESS_USER) -> DataFrame:
    """Rows a user sees in the ledger and the customer table (0 without a policy)."""
    w = Warehouse(spark, base_dir)
    cat = w.catalog()
    parts = []
    for key in (LEDGER, DEMO_CUSTOMER):
        seen = X.secure_read(w.require(key), cat, key, user)
        parts.append(seen.agg(F.count(F.lit(1)).alias("visible_rows")).select(F.lit(key[2]).alias("tabla"), "visible_rows"))
    return parts[0].unionByName(parts[1])


def secure_read_open_if_unprotected(
    spark: SparkSession, base_dir: str, user: str = BI_READER, table=DEMO_PART
) -> DataFrame:
    """A shared table read with tables carrying no policy open to everyone."""
    w = Warehouse(spark, base_dir)
    return X.secure_read(w.require(table), w.catalog(), table, user, open_if_unprotected=True)


def _ledger_grants(w: Warehouse) -> tuple[DataFrame, dict[str, list[str]]]:
    """The ledger and its grants."""
    ledger = w.require(LEDGER)
    return ledger, X.grants_by_grantee(X.table_policies(w.catalog(), LEDGER))


def visible_rows_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """(grantee, entry_id) for every ledger row each grantee sees, in one scan."""
    ledger, grants = _ledger_grants(Warehouse(spark, base_dir))
    return X.visible_to(ledger, grants, ["entry_id"])


def visible_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each grantee sees in every protected table whose data is available.

    One aggregate pass per table; the catalog's table list is metadata.
    """
    w = Warehouse(spark, base_dir)
    grants_by_table, locations = w.protected_tables()

    def build(key):
        df = w.read_location(locations.get(key))
        if df is None:
            return None
        return X.visible_counts(df, grants_by_table[key]).select(
            F.lit(key[0]).alias("proyecto"), F.lit(key[1]).alias("dataset"), F.lit(key[2]).alias("tabla"),
            "usuario", F.col("visible_rows").cast("long"), F.col("total_rows").cast("long"),
        )

    parts = [p for p in plan_each(sorted(grants_by_table), build) if p is not None]
    if not parts:
        return spark.createDataFrame(
            [], "proyecto string, dataset string, tabla string, usuario string, visible_rows bigint, total_rows bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _visible_entries(w: Warehouse, columns: list[str]) -> DataFrame:
    """(usuario, entry_id, *columns) with one row per (grantee, entry_id).

    Copies share every value, so the ledger is de-duplicated once, before
    the fan-out to grantees, by a hash distinct over only the columns the
    job and the filters need (wide free-text columns stay out of the shuffle).
    """
    ledger, grants = _ledger_grants(w)
    texts = [t for ts in grants.values() for t in ts]
    keep = ["entry_id", *columns]
    needed = [c for c in ledger.columns if c in keep or c in X.referenced_columns(ledger, texts)]
    unique = ledger.select(*needed).distinct()
    return X.visible_to(unique, grants, keep)


def secure_aggregate_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grantee, country and currency: entries, total amount and distinct accounts."""
    rows = _visible_entries(Warehouse(spark, base_dir), ["country", "currency", "amount", "account_code"])
    return rows.groupBy("usuario", "country", "currency").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("account_code").alias("accounts"),
    )


def rows_visible_to_nobody(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows no installed policy grants to anyone."""
    w = Warehouse(spark, base_dir)
    ledger, grants = _ledger_grants(w)
    return X.visible_to_nobody(ledger, shortest_filters(ledger, [t for ts in grants.values() for t in ts]))


def secure_join_orders_customer(spark: SparkSession, base_dir: str, user: str = BI_READER) -> DataFrame:
    """Customers with their visible orders, both sides filtered by the user's own policies.

    Orders are aggregated per customer before the join, so only one row per
    customer is shuffled to meet the customer side.
    """
    w = Warehouse(spark, base_dir)
    cat = w.catalog()
    orders = X.secure_read(w.require(DEMO_ORDERS), cat, DEMO_ORDERS, user)
    customers = X.secure_read(w.require(DEMO_CUSTOMER), cat, DEMO_CUSTOMER, user)
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total_price")
    )
    return customers.join(per_customer, customers["c_custkey"] == per_customer["o_custkey"]).select(
        "c_custkey", "c_name", "orders", "total_price"
    )


def _daily(rows: DataFrame) -> DataFrame:
    late = F.col("ingested_at") > F.col("booked_at") + F.expr("INTERVAL 24 HOURS")
    return rows.groupBy(F.to_date("booked_at").alias("day"), "business_unit").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("total_amount"),
        F.count_if(late).alias("late_entries"),
    )


def ledger_secure_daily(spark: SparkSession, base_dir: str, user: str = BI_READER) -> DataFrame:
    """Daily ledger totals by business unit over one user's visible entries."""
    w = Warehouse(spark, base_dir)
    seen = X.secure_read(w.require(LEDGER), w.catalog(), LEDGER, user)
    # Re-delivered rows are exact copies, so a hash distinct over the report's
    # columns keeps one row per entry_id (and combines map-side).
    unique = seen.select("entry_id", "booked_at", "business_unit", "amount", "ingested_at").distinct()
    return _daily(unique)


def secure_read_as_of_batch(
    spark: SparkSession, base_dir: str, user: str = BI_READER, batch: int | None = None
) -> DataFrame:
    """Ledger rows a user could see under the policies of an earlier audit batch."""
    w = Warehouse(spark, base_dir)
    audit = w.audit()
    if batch is None:
        m = A.max_batch(audit)
        batch = -1 if m is None else m - 1
    g = X.as_grantee(user)
    p, d, t = LEDGER
    texts = [
        r["condiciones"]
        for r in audit.where(
            (F.col("batch_id") == batch) & (F.col("proyecto") == p) & (F.col("dataset") == d)
            & (F.col("tabla") == t) & (F.col("usuario") == g)
        ).select("condiciones").distinct().collect()
    ]
    return X.secure_read_texts(w.require(LEDGER), texts).select("entry_id", "booked_at", "amount")


def change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows gained and lost by each grantee whose ledger filter changed between the latest batches.

    One aggregate over the de-duplicated ledger computes every changed
    grantee's before, after, gained and lost counts together.
    """
    w = Warehouse(spark, base_dir)
    audit = w.audit()
    m = A.max_batch(audit)
    schema = "usuario string, before bigint, after bigint, gained bigint, lost bigint"
    if m is None:
        return spark.createDataFrame([], schema)
    p, d, t = LEDGER
    rows = (
        audit.where(
            F.col("batch_id").isin(m - 1, m) & (F.col("proyecto") == p) & (F.col("dataset") == d) & (F.col("tabla") == t)
        )
        .select("usuario", "batch_id", "condiciones")
        .distinct()
        .collect()
    )
    sets: dict[str, dict[int, set[str]]] = {}
    for r in rows:
        sets.setdefault(r["usuario"], {m - 1: set(), m: set()})[int(r["batch_id"])].add(r["condiciones"])
    changed = sorted(u for u, s in sets.items() if s[m - 1] != s[m])
    if not changed:
        return spark.createDataFrame([], schema)
    texts = [c for u in changed for b in (m - 1, m) for c in sets[u][b]]
    raw = w.require(LEDGER)
    keep = ["entry_id"] + [c for c in X.referenced_columns(raw, texts) if c != "entry_id"]
    ledger = raw.select(*keep).distinct()
    verdict = X.check_filters(ledger, texts)

    def ok(texts):
        return [x for x in sorted(texts) if verdict.get(x) is None]

    aggs = []
    for i, u in enumerate(changed):
        before = X.granted(ok(sets[u][m - 1]))
        after = X.granted(ok(sets[u][m]))
        aggs += [
            F.count_if(before).alias(f"b{i}"), F.count_if(after).alias(f"a{i}"),
            F.count_if(after & ~before).alias(f"g{i}"), F.count_if(before & ~after).alias(f"l{i}"),
        ]
    row = ledger.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(u).alias("usuario"), F.col(f"b{i}").alias("before"), F.col(f"a{i}").alias("after"),
                F.col(f"g{i}").alias("gained"), F.col(f"l{i}").alias("lost"),
            )
            for i, u in enumerate(changed)
        ]
    )
    return row.select(F.inline(pairs))


def approx_visible_distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts among each grantee's visible ledger rows.

    The rows of an account meet in one task, which notes who sees any of them. That
    costs less than a sketch for every grantee, and the counts are exact.
    """
    ledger, grants = _ledger_grants(Warehouse(spark, base_dir))
    names = sorted(grants)
    if not names:
        return spark.createDataFrame([], "usuario string, accounts double")
    counts = distinct_values(ledger, Matcher(ledger, [grants[g] for g in names]), "account_code")
    accounts = F.coalesce("n", F.lit(0)).cast("double").alias("accounts")
    return numbered(spark, names).join(counts, "number", "left").select("usuario", accounts)


def approx_visible_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of each grantee's visible amounts."""
    ledger, grants = _ledger_grants(Warehouse(spark, base_dir))
    names = sorted(grants)
    if not names:
        return spark.createDataFrame([], "usuario string, n bigint, p50 double, p95 double")
    matcher = Matcher(ledger, [grants[g] for g in names])
    rows = matcher.rows(ledger.where(F.col("amount").isNotNull()), "amount", key="entry_id")
    ranked = ranked_values(rows, matcher, "amount", [0.5, 0.95])
    return numbered(spark, names).join(ranked, "number").select("usuario", "n", F.col("q0").alias("p50"), F.col("q1").alias("p95"))


def numbered(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(number, usuario): grantees by their place in ``names``."""
    return spark.createDataFrame([(k, str(name)) for k, name in enumerate(names)], "number bigint, usuario string")


def rule_effects(ledger: DataFrame, rules: DataFrame, key: str = "entry_id") -> DataFrame:
    """(rule_seq, usuario, clause, granted, only_here) of rule rows on one table.

    ``granted`` counts the rows that a rule's clause matches, ``only_here`` those
    that no other rule of its grantee does: what deleting the rule would hide.
    All clauses are tested together in one scan.
    """
    own = rules.groupBy("usuario", "clause").agg(F.count(F.lit(1)).alias("copies")).orderBy("usuario", "clause").collect()
    if not own:
        return rules.select("rule_seq", "usuario", "clause", F.lit(0).cast("long").alias("granted"), F.lit(0).cast("long").alias("only_here"))
    grantees = np.unique([r.usuario for r in own], return_inverse=True)[1]
    place = np.arange(len(own)) - np.searchsorted(grantees, grantees)
    turns = [np.flatnonzero(place == k) for k in range(place.max() + 1)]
    single = np.array([r.copies == 1 for r in own])

    def effects(truth: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        once = np.zeros((grantees[-1] + 1, truth.shape[1]), np.uint8)
        again = once.copy()
        for turn in turns:  # the first rule of every grantee, then the second, and so on
            again[grantees[turn]] |= once[grantees[turn]] & truth[turn]
            once[grantees[turn]] |= truth[turn]
        return np.stack([bits(truth), bits(truth & ~again[grantees]) * single], axis=1)

    matcher = Matcher(ledger, [[r.clause] for r in own])
    totals = matched_totals(matcher.rows(ledger, key=key), matcher, ["granted", "only_here"], effects)
    numbers = rules.sparkSession.createDataFrame(
        [(k, r.usuario, r.clause) for k, r in enumerate(own)], "number bigint, usuario string, clause string"
    )
    return rules.join(numbers.join(totals, "number"), ["usuario", "clause"], "left").select(
        "rule_seq", "usuario", "clause", F.coalesce("granted", F.lit(0)).alias("granted"), F.coalesce("only_here", F.lit(0)).alias("only_here")
    )


def rule_row_effect(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """What each rule row on the ledger grants, and what its grantee would lose without it."""
    w = Warehouse(spark, base_dir)
    rules, targets = w.rules(version), w.targets()
    good, _ = compile_valid(rules, targets)
    on_ledger = X.table_policies(good, LEDGER).select("usuario")
    p, d, t = LEDGER
    own = with_clauses(with_grantee(rules_existing_tables(rules, targets))).where("clause is not null")
    own = own.where((F.col("Proyecto") == p) & (F.col("Dataset") == d) & (F.col("Tabla") == t))
    return rule_effects(w.require(LEDGER), own.join(on_ledger, "usuario", "left_semi").select("rule_seq", "usuario", "clause"))


def exposure(ledger: DataFrame, filters: DataFrame, run_ends: list) -> DataFrame:
    """(usuario, exposed, still_visible, closed) over the whole history of a table's filters.

    ``filters`` has usuario, condiciones and batch_id, the number of the run from 1
    on; ``run_ends`` holds the time at which each run but the last ended. A
    filter exposes the rows that had arrived before the end of the last run
    with it. So each different filter is tested once a row, however many runs had it.
    """
    latest = F.max("batch_id").alias("last_run")
    own = filters.groupBy("usuario", "condiciones").agg(latest).orderBy("usuario", "condiciones").collect()
    names, starts = np.unique([r.usuario for r in own], return_index=True)
    runs = len(run_ends) + 1
    last = np.array([min(r.last_run, runs) for r in own])
    ended = F.size(F.filter(F.array(*[A.ts_literal(t) for t in run_ends]).cast("array<timestamp>"), lambda t: t <= F.col("ingested_at")))

    def exposures(truth: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        arrived = np.packbits(batch["ended"].to_numpy() < np.arange(1, runs + 1)[:, None], axis=1)
        seen = truth & arrived[last - 1]
        now = seen * (last == runs)[:, None]
        return np.stack([bits(np.bitwise_or.reduceat(x, starts, axis=0)) for x in (seen, now)], axis=1)

    totals = "usuario string, exposed bigint, still_visible bigint, closed bigint"
    if not own:
        return filters.sparkSession.createDataFrame([], totals)
    matcher = Matcher(ledger, [[r.condiciones] for r in own])
    rows = matcher.rows(ledger, ended.alias("ended"), key="entry_id")
    counts = matched_totals(rows, matcher, ["exposed", "still_visible"], exposures)
    exposed, visible = F.coalesce("exposed", F.lit(0)), F.coalesce("still_visible", F.lit(0))
    return numbered(filters.sparkSession, names).join(counts, "number", "left").select(
        "usuario", exposed.alias("exposed"), visible.alias("still_visible"), (exposed - visible).alias("closed")
    )


def past_exposure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger entries that each grantee could ever see under past runs, and which of them are closed now."""
    w = Warehouse(spark, base_dir)
    audit = w.audit()
    filters = X.table_policies(A.repaired(audit), LEDGER).select("usuario", "condiciones", "batch_id")
    return exposure(w.require(LEDGER), filters, A.run_starts(audit)[1:])


def refresh_extracts(store: Extracts, ledger: DataFrame, before: dict, now: dict, known: Column) -> DataFrame:
    """Bring stored extracts from the filters ``before`` to those of ``now``; returns (usuario, entry_id, action).

    ``known`` is true for entries that were there at the last refresh. Refreshing
    again with the same arguments leaves every extract as it is.
    """
    changes = access_changes(ledger, before, now, known, store.key)
    return store.changes(store.apply(changes)).select("usuario", F.col(f"row.{store.key}").alias(store.key), "action")


def secure_extract_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes that bring every grantee's ledger extract from the last but one run's filters to the last's.

    The extracts are first stored as the earlier run left them, with the entries
    that had arrived before the last run, and the changes are then applied.
    """
    w = Warehouse(spark, base_dir)
    ledger, audit = w.require(LEDGER), w.audit()
    store = Extracts(spark, f"{new_state_dir(spark, 'extracts')}/ledger", ledger.schema, "entry_id")
    starts = A.run_starts(audit)
    if not starts:
        return spark.createDataFrame([], "usuario string, entry_id bigint, action string")
    policies = X.table_policies(A.in_runs(audit), LEDGER)
    old, new = (X.grants_by_grantee(policies.where(F.col("batch_id") == n)) for n in (len(starts) - 1, len(starts)))
    known = F.col("ingested_at") < A.ts_literal(starts[-1])
    refresh_extracts(store, ledger.where(known), {}, old, F.lit(False))
    return refresh_extracts(store, ledger, old, new, known)


def rule_value_mismatches(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Ledger values that a rule misses only by case, outer spaces or Unicode form, and the entries concerned."""
    w = Warehouse(spark, base_dir)
    p, d, t = LEDGER
    rules = w.rules(version).where((F.col("Proyecto") == p) & (F.col("Dataset") == d) & (F.col("Tabla") == t))
    return value_mismatches(w.require(LEDGER), rules, "entry_id")
