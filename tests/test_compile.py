"""Rule compilation: atoms, clauses, grouping, names, fingerprints and checks."""

from __future__ import annotations

import hashlib

from rowguard.operators import rules as R
from rowguard.operators.compile import compile_policies, policy_name_collisions
from tests.rules_data import V1, rules, targets


def sha(*parts):
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def compiled(spark, rows, **kw):
    return {(r.tabla, r.usuario): r for r in compile_policies(rules(spark, rows), targets(spark), **kw).collect()}


def test_worked_example_version_1(spark):
    c = compiled(spark, V1)
    assert set(c) == {
        ("customer", "user:ana@example.com"), ("customer", "user:bo@example.com"),
        ("orders", "user:ana@example.com"), ("orders", "user:cy@example.com"), ("supplier", "user:bo@example.com"),
    }
    ana = c[("customer", "user:ana@example.com")]
    assert ana.condiciones == "(c_mktsegment = 'BUILDING' AND c_acctbal > 5000) OR (c_nationkey IN (1, 2))"
    assert ana.policy_name == "rls_demo_tpch_customer_user_ana_example_com"
    assert ana.hash_id == sha("demo", "tpch", "user:ana@example.com", ana.condiciones)
    assert ana.hash_id.startswith("a700cc8857b9")
    # A half-filled pair is dropped, leaving the other atom.
    assert c[("orders", "user:ana@example.com")].condiciones == "(o_orderstatus = 'F')"


def test_spellings_merge_and_order_follows_rule_seq(spark):
    rows = [
        ("demo", "tpch", "customer", "user:a@x", "c_nationkey", "= 2", None, None),
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1", None, None),
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1", None, None),
    ]
    df = rules(spark, rows).repartition(3)
    out = compile_policies(df, targets(spark)).collect()
    assert len(out) == 1
    assert out[0].condiciones == "(c_nationkey = 2) OR (c_nationkey = 1) OR (c_nationkey = 1)"
    raw = compile_policies(df, targets(spark), raw_grouping=True).collect()
    assert sorted(r.raw_usuario for r in raw) == ["a@x", "user:a@x"]
    assert len({r.policy_name for r in raw}) == 1


def test_or_inside_condition_is_kept_as_written(spark):
    rows = [("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1 OR c_nationkey = 2", "c_acctbal", "> 0")]
    out = compile_policies(rules(spark, rows), targets(spark)).first()
    assert out.condiciones == "(c_nationkey = 1 OR c_nationkey = 2 AND c_acctbal > 0)"


def test_no_atoms_gives_no_policy(spark):
    rows = [("demo", "tpch", "customer", "a@x", "c_nationkey", None, None, "= 1")]
    assert compile_policies(rules(spark, rows), targets(spark)).count() == 0
    assert R.rules_without_atoms(rules(spark, rows)).count() == 1


def test_last_row_fingerprint_covers_only_the_last_row(spark):
    rows = [
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1", None, None),
        ("demo", "tpch", "customer", "a@x", "c_mktsegment", "= 'it''s'", "c_acctbal", "> 0"),
    ]
    out = compile_policies(rules(spark, rows), targets(spark), hash_mode="last_row").first()
    atoms = ["c_mktsegment = 'it''s'", "c_acctbal > 0"]
    assert out.hash_id == sha("demo", "tpch", "user:a@x", repr(atoms))
    empty_last = rows + [("demo", "tpch", "customer", "a@x", None, None, None, None)]
    out = compile_policies(rules(spark, empty_last), targets(spark), hash_mode="last_row").first()
    assert out.hash_id == sha("demo", "tpch", "user:a@x", "[]")


def test_name_collisions_are_reported(spark):
    rows = [
        ("demo", "tpch", "customer", "a.b@x", "c_nationkey", "= 1", None, None),
        ("demo", "tpch", "customer", "a_b@x", "c_nationkey", "= 2", None, None),
    ]
    c = compile_policies(rules(spark, rows), targets(spark))
    assert c.count() == 2
    col = policy_name_collisions(c).first()
    assert col.ngrantees == 2 and col.grantees == ["user:a.b@x", "user:a_b@x"]
    issues = {(r.rule_seq, r.issue) for r in R.rule_issues(rules(spark, rows), targets(spark)).collect()}
    assert issues == {(1, "name_collision"), (2, "name_collision")}


def test_rule_issues_cover_each_reason(spark):
    rows = [
        ("demo", "tpch", "customer", None, "c_acctbal", "> 0", None, None),
        ("demo", "tpch", "missing", "a@x", "x", "= 1", None, None),
        ("demo", "tpch", "customer", "a@x", "c_acctbal", "> 0", "c_nationkey", None),
        ("demo", "tpch", "customer", "b@x", None, None, None, None),
    ]
    got = {(r.rule_seq, r.issue) for r in R.rule_issues(rules(spark, rows), targets(spark)).collect()}
    assert got == {(1, "incomplete_key"), (2, "missing_table"), (3, "half_pair"), (4, "no_atoms")}


def test_atom_validation_flags_escapes(spark):
    # Made-up hostile conditions.
    rows = [
        ("demo", "tpch", "customer", "a@x", "c_nationkey", "= 1) OR (1=1", None, None),
        ("demo", "tpch", "customer", "a@x", "c_mktsegment", "= 'AR' -- temporal", None, None),
        ("demo", "tpch", "customer", "a@x", "c_mktsegment", "= 'AR'; DROP TABLE x", None, None),
        ("demo", "tpch", "customer", "a@x", "c_mktsegment", "IN (SELECT 1)", None, None),
        ("demo", "tpch", "customer", "a@x", "nope", "= 1", None, None),
        ("demo", "tpch", "customer", "a@x", "C_MKTSEGMENT", "= 'x;--(' ", None, None),
        ("demo", "tpch", "customer", "a@x", "lower(c_mktsegment)", "= 'building'", None, None),
    ]
    got = {(r.rule_seq, r.reason) for r in R.atom_validation(rules(spark, rows), targets(spark)).collect()}
    assert got == {
        (1, "parenthesis"), (2, "comment"), (3, "statement_break"), (4, "subquery_or_call"), (5, "unknown_column"),
    }


def test_rule_pairs_match_prefixes_in_any_case(spark):
    df = spark.createDataFrame(
        [(1, "d1", "c1", "d3", None)], "rule_seq long, DIMENSION_1 string, condicion_1 string, dimension_3 string, x string"
    )
    got = [tuple(r) for r in R.rule_pairs(df).collect()]
    assert got == [(1, 1, "d1", "c1"), (1, 3, "d3", None)]
