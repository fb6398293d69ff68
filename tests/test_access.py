"""Protected reads against brute force, and the laws a row filter must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowguard.operators import access as X
from rowguard.operators.compile import compile_policies
from rowguard.plans import secure_reports as S
from rowguard.plans.warehouse import LEDGER, Warehouse
from tests.compare import duck
from tests.rules_data import V1, rules, targets

CUSTOMER = ("demo", "tpch", "customer")


@pytest.mark.parametrize("folder,expected", [("sf0.001", 24), ("sf0.01", 252)])
def test_worked_example_read_matches_spelled_out_predicate(spark, data_dir, folder, expected):
    base = f"{data_dir}/{folder}"
    policies = compile_policies(rules(spark, V1), targets(spark))
    cust = spark.read.parquet(f"{base}/customer.parquet")
    got = sorted(r[0] for r in X.secure_read(cust, policies, CUSTOMER, "ana@example.com").select("c_custkey").collect())
    _, rows = duck(base, "SELECT c_custkey FROM customer WHERE (c_mktsegment = 'BUILDING' AND c_acctbal > 5000) OR (c_nationkey IN (1, 2)) ORDER BY 1")
    assert got == [r[0] for r in rows]
    assert len(got) == expected


def test_no_policy_reads_nothing_with_the_same_columns(spark, sf001):
    w = Warehouse(spark, sf001)
    cust = w.require(CUSTOMER)
    out = X.secure_read(cust, w.catalog(), CUSTOMER, "nadie@example.com")
    assert out.columns == cust.columns and out.count() == 0


def test_open_if_unprotected_only_for_tables_without_policies(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    empty = spark.createDataFrame([], "proyecto string, dataset string, tabla string, usuario string, policy_name string, condiciones string")
    assert X.secure_read(df, empty, ("p", "d", "t"), "u", open_if_unprotected=True).count() == 2
    assert X.secure_read(df, empty, ("p", "d", "t"), "u").count() == 0


def test_null_hides_and_bad_filters_grant_nothing(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k long, v string")
    cat = spark.createDataFrame(
        [
            ("p", "d", "t", "user:u", "n1", "v = 'a'"),
            ("p", "d", "t", "user:u", "n2", "v <> 'a'"),
            ("p", "d", "t", "user:u", "n3", "(k = 3"),
            ("p", "d", "t", "user:u", "n4", "nope = 1"),
            ("p", "d", "t", "user:u", "n5", "k"),
            ("p", "d", "t", "user:u", "n6", "k = 2) OR (1=1"),
        ],
        "proyecto string, dataset string, tabla string, usuario string, policy_name string, condiciones string",
    )
    got = sorted(r.k for r in X.secure_read(df, cat, ("p", "d", "t"), "u").collect())
    assert got == [1, 3]
    bad = X.unusable_filters(df, [r.condiciones for r in cat.collect()] + ["count(*) > 0"])
    assert bad == {"(k = 3": "syntax", "nope = 1": "analysis", "k": "not_boolean", "k = 2) OR (1=1": "syntax",
                   "count(*) > 0": "analysis"}


def test_one_pass_read_equals_each_users_read(spark, sf01):
    w = Warehouse(spark, sf01)
    many = S.visible_rows_by_user(spark, sf01)
    for g in [r[0] for r in many.select("usuario").distinct().limit(4).collect()]:
        single = X.secure_read(w.require(LEDGER), w.catalog(), LEDGER, g).select("entry_id")
        assert sorted(r[0] for r in many.where(F.col("usuario") == g).select("entry_id").collect()) == sorted(
            r[0] for r in single.collect()
        )


def test_counts_and_nobody_agree_with_rows(spark, sf01):
    w = Warehouse(spark, sf01)
    ledger = w.require(LEDGER)
    grants = X.grants_by_grantee(X.table_policies(w.catalog(), LEDGER))
    rows = X.visible_to(ledger, grants, ["entry_id"]).groupBy("usuario").count().collect()
    counts = {r.usuario: r.visible_rows for r in X.visible_counts(ledger, grants).collect()}
    assert {r.usuario: r["count"] for r in rows} == {g: n for g, n in counts.items() if n}
    nobody = S.rows_visible_to_nobody(spark, sf01).count()
    anyone = X.visible_to(ledger, grants, ["entry_id"]).select("entry_id").distinct().count()
    distinct_all = ledger.select("entry_id").distinct().count()
    assert nobody + anyone >= distinct_all


def test_adding_a_policy_never_hides_a_row(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "k long, m long")
    one = X.secure_read_texts(df, ["m = 1"]).count()
    two = X.secure_read_texts(df, ["m = 1", "k > 25"]).count()
    assert two >= one


def test_pushed_filters_reach_the_scan(spark, sf01):
    w = Warehouse(spark, sf01)
    cust = spark.read.parquet(f"{sf01}/customer.parquet")
    policies = compile_policies(rules(spark, V1), targets(spark))
    plan = X.secure_read(cust, policies, CUSTOMER, "ana@example.com").select("c_custkey")._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "c_mktsegment" in pushed.split("PushedFilters")[1] and "PythonUDF" not in plan
    spread_plan = X.secure_read(w.require(LEDGER), w.catalog(), LEDGER, "svc-bi-lector@corp.example")._jdf.queryExecution().executedPlan().toString()
    pushed = spread_plan.split("PushedFilters: [")[1].split("]")[0]
    assert "country" in pushed


def test_aggregate_by_user_equals_join_of_visible_rows(spark, sf01):
    got = {
        (r.usuario, r.country, r.currency): (r.entries, round(r.total_amount or 0, 6), r.accounts)
        for r in S.secure_aggregate_by_user(spark, sf01).collect()
    }
    w = Warehouse(spark, sf01)
    pairs = S.visible_rows_by_user(spark, sf01).distinct()
    ledger = w.require(LEDGER).select("entry_id", "country", "currency", "amount", "account_code").distinct()
    brute = pairs.join(ledger, "entry_id").groupBy("usuario", "country", "currency").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total"), F.countDistinct("account_code").alias("accounts")
    )
    want = {(r.usuario, r.country, r.currency): (r.entries, round(r.total or 0, 6), r.accounts) for r in brute.collect()}
    assert got == want and got


def test_narrowed_tables_can_be_read(spark):
    df = spark.createDataFrame([(1, "AR"), (2, "UY")], "k long, country string")
    assert [r.k for r in X.secure_read_texts(df.select("k"), ["country = 'AR'"]).collect()] == [1]


def test_referenced_columns_are_those_that_filters_read(spark):
    df = spark.createDataFrame([], "a long, B string, memo string, c double")
    assert X.referenced_columns(df, ["b = 'memo a'", "(A > 1 AND lower(b) LIKE 'x%')"]) == ["a", "B"]
    assert X.referenced_columns(df, ["b <> \"'\" AND memo = 'x'", "nope = 1"]) == ["B", "memo"]


def test_breakout_text_grants_nothing_in_one_pass_reads(spark):
    # Made-up filter that escapes its parentheses once joined with another.
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    grants = {"user:u": ["k = 2) OR (1=1", "k = 3"], "user:v": ["k = 1) OR (1=1"]}
    rows = {(r.usuario, r.k) for r in X.visible_to(df, grants, ["k"]).collect()}
    assert rows == {("user:u", 3)}
    counts = {r.usuario: r.visible_rows for r in X.visible_counts(df, grants).collect()}
    assert counts == {"user:u": 1, "user:v": 0}


def test_secure_view_for_sql_users(spark, sf001):
    policies = compile_policies(rules(spark, V1), targets(spark))
    cust = spark.read.parquet(f"{sf001}/customer.parquet")
    X.register_secure_view("customer_for_ana", cust, policies, CUSTOMER, "ana@example.com")
    n = spark.sql("SELECT count(*) FROM customer_for_ana WHERE c_acctbal IS NOT NULL").first()[0]
    assert n == X.secure_read(cust, policies, CUSTOMER, "ana@example.com").where("c_acctbal IS NOT NULL").count() == 24


def test_change_impact_equals_per_user_set_arithmetic(spark, sf01):
    w = Warehouse(spark, sf01)
    audit = w.audit()
    m = audit.agg(F.max("batch_id")).first()[0]
    ledger = w.require(LEDGER)
    led = audit.where(F.col("tabla") == LEDGER[2]).where(F.col("proyecto") == LEDGER[0]).where(F.col("dataset") == LEDGER[1])
    out = {r.usuario: (r.before, r.after, r.gained, r.lost) for r in S.change_impact(spark, sf01).collect()}
    assert out
    for u, got in out.items():
        def ids(b):
            texts = [r[0] for r in led.where((F.col("batch_id") == b) & (F.col("usuario") == u)).select("condiciones").distinct().collect()]
            return {r[0] for r in X.secure_read_texts(ledger, texts).select("entry_id").collect()}

        before, after = ids(m - 1), ids(m)
        assert got == (len(before), len(after), len(after - before), len(before - after))


def test_approximations_stay_within_their_bounds(spark, sf01):
    pairs = S.visible_rows_by_user(spark, sf01)
    ledger = Warehouse(spark, sf01).require(LEDGER).select("entry_id", "account_code", "amount").distinct()
    joined = pairs.distinct().join(ledger, "entry_id")
    exact = {r.usuario: r.n for r in joined.groupBy("usuario").agg(F.countDistinct("account_code").alias("n")).collect()}
    approx = {r.usuario: r.accounts for r in S.approx_visible_distinct_accounts(spark, sf01).collect()}
    for u, est in approx.items():
        n = exact.get(u, 0)
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n
    amounts: dict = {}
    for r in joined.where(F.col("amount").isNotNull()).select("usuario", "amount").collect():
        amounts.setdefault(r.usuario, []).append(r.amount)
    for r in S.approx_visible_amount_quantiles(spark, sf01).collect():
        vals = sorted(amounts[r.usuario])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * len(vals)) for i in ranks) <= 0.01 * len(vals) + 1


def test_secured_reports_match_duckdb_evaluating_the_same_filter(spark, sf01):
    from tests.compare import assert_same

    w = Warehouse(spark, sf01)
    texts = X.grants_by_grantee(X.table_policies(w.catalog(), LEDGER)).get("user:svc-bi-lector@corp.example", [])
    assert texts
    pred = " OR ".join(f"({t})" for t in texts)
    daily_sql = f"""
        SELECT CAST(booked_at AS DATE) AS day, business_unit, count(*) AS entries, sum(amount) AS total_amount,
               count(*) FILTER (WHERE ingested_at > booked_at + INTERVAL 24 HOUR) AS late_entries
        FROM (SELECT DISTINCT * FROM ledger_entries WHERE {pred}) GROUP BY 1, 2
    """
    assert_same(S.ledger_secure_daily(spark, sf01), sf01, daily_sql)
    assert_same(S.secure_read(spark, sf01), sf01, f"SELECT * FROM ledger_entries WHERE {pred}")


def test_guard_looks_at_the_analysed_filter(spark):
    from rowguard.operators.access import check_filters

    df = spark.createDataFrame([("please select", 1)], "v string, k int")
    call = "reflect('java.lang.System', 'lineSeparator') is not null"
    hidden = [f"try_{call}", f"k = 1 or {call}", f'v = "\'" or {call} or v = "\'"', "k in (select 1)"]
    verdict = check_filters(df, ['v = "please select"', *hidden])
    assert verdict.pop('v = "please select"') is None
    assert set(verdict.values()) == {"subquery_or_call"}
