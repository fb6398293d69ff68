"""Compile-then-read equals a plain-Python evaluation of the same rules (SQL three-valued logic)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowguard.operators import access as X
from rowguard.operators.compile import compile_policies
from tests.rules_data import rules, targets

# Atom menu over the customer table: (dimension, condition, Python test of a value).
ATOMS = [
    ("c_nationkey", "= 1", "c_nationkey", lambda v: v == 1),
    ("c_nationkey", "IN (2, 3)", "c_nationkey", lambda v: v in (2, 3)),
    ("c_acctbal", "> 5000", "c_acctbal", lambda v: v > 5000),
    ("c_acctbal", "< 0", "c_acctbal", lambda v: v < 0),
    ("c_mktsegment", "= 'BUILDING'", "c_mktsegment", lambda v: v == "BUILDING"),
    ("c_mktsegment", "LIKE 'AUTO%'", "c_mktsegment", lambda v: v.startswith("AUTO")),
]
USERS = ["a@x", "user:a@x", "b@x"]

atom = st.one_of(st.none(), st.integers(0, len(ATOMS) - 1))
rule = st.tuples(st.sampled_from(USERS), atom, atom)


def truth(row, idx):
    _, _, col, test = ATOMS[idx]
    v = row[col]
    return None if v is None else bool(test(v))


def and3(values):
    if any(v is False for v in values):
        return False
    if any(v is None for v in values):
        return None
    return True


def or3(values):
    if any(v is True for v in values):
        return True
    if any(v is None for v in values):
        return None
    return False


def expected(customers, spec, user):
    grantee = user if user.startswith("user:") else "user:" + user
    clauses = []
    for u, a1, a2 in spec:
        if (u if u.startswith("user:") else "user:" + u) != grantee:
            continue
        atoms = [a for a in (a1, a2) if a is not None]
        if atoms:
            clauses.append(atoms)
    if not clauses:
        return []
    return sorted(r["c_custkey"] for r in customers if or3([and3([truth(r, a) for a in c]) for c in clauses]) is True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rule, min_size=1, max_size=6))
def test_secure_read_equals_python(spark, odd, spec):
    cust = spark.read.parquet(f"{odd}/customer.parquet")
    rows = [r.asDict() for r in cust.collect()]
    data = []
    for u, a1, a2 in spec:
        d1 = (ATOMS[a1][0], ATOMS[a1][1]) if a1 is not None else (None, None)
        d2 = (ATOMS[a2][0], ATOMS[a2][1]) if a2 is not None else (None, None)
        data.append(("demo", "tpch", "customer", u, *d1, *d2))
    policies = compile_policies(rules(spark, data), targets(spark))
    for user in ("a@x", "b@x"):
        got = sorted(r[0] for r in X.secure_read(cust, policies, ("demo", "tpch", "customer"), user).select("c_custkey").collect())
        assert got == expected(rows, spec, user)


def test_adding_an_atom_to_a_clause_never_reveals_a_row(spark, odd):
    cust = spark.read.parquet(f"{odd}/customer.parquet")
    base = [("demo", "tpch", "customer", "a@x", "c_nationkey", "IN (2, 3)", None, None)]
    narrower = [("demo", "tpch", "customer", "a@x", "c_nationkey", "IN (2, 3)", "c_acctbal", "> 5000")]
    wider = base + [("demo", "tpch", "customer", "a@x", "c_acctbal", "< 0", None, None)]
    key = ("demo", "tpch", "customer")

    def seen(data):
        pol = compile_policies(rules(spark, data), targets(spark))
        return {r[0] for r in X.secure_read(cust, pol, key, "a@x").select("c_custkey").collect()}

    assert seen(narrower) <= seen(base) <= seen(wider)
