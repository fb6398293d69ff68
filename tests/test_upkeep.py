"""Compact audit logs, rollbacks, shorter filters, nearly matching values and stored extracts, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from rowguard.operators import audit as A
from rowguard.operators.simplify import simplify_policies
from rowguard.operators.value_check import condition_texts, value_mismatches
from rowguard.plans.sync import SyncState, roll_back, sync
from rowguard.schemas import AUDIT, RULES
from rowguard.sources.tables import read_audit
from tests.rules_data import RUN_1, RUN_2, V1, V2, rules, targets

POLICY = ["proyecto", "dataset", "tabla", "usuario", "policy_name", "condiciones"]


def test_compact_log_repeats_every_run(spark, sf01, odd):
    for audit in (read_audit(spark, sf01), read_audit(spark, odd), spark.createDataFrame([], AUDIT)):
        runs, starts = {}, {}
        for r in A.repaired(audit).collect():
            runs.setdefault(r.batch_id, set()).add(tuple(r[c] for c in POLICY))
            starts[r.batch_id] = min(starts.get(r.batch_id, r.fecha), r.fecha)
        periods = A.compacted(audit).collect()
        again = Counter((n, tuple(r[c] for c in POLICY)) for r in periods for n in range(r.first_run, r.last_run + 1))
        assert again == Counter((n, p) for n, own in runs.items() for p in own)
        for r in periods:
            policy = tuple(r[c] for c in POLICY)
            assert policy not in runs.get(r.first_run - 1, ()) and policy not in runs.get(r.last_run + 1, ())
            assert (r.valid_from, r.valid_to) == (starts[r.first_run], starts.get(r.last_run + 1))
            assert r.hash_id == hashlib.sha256(f"{r.proyecto}|{r.dataset}|{r.usuario}|{r.condiciones}".encode()).hexdigest()


def _installed(state):
    return {(r.tabla, r.usuario, r.condiciones) for r in state.policies().collect()}


def test_rollback_restores_the_run_before(spark):
    state = SyncState(spark, tempfile.mkdtemp(prefix="rowguard-rollback-"))
    sync(state, rules(spark, V1), targets(spark), RUN_1)
    first = _installed(state)
    sync(state, rules(spark, V2), targets(spark), RUN_2)
    second = _installed(state)
    assert first != second
    later = RUN_2.replace(day=RUN_2.day + 1)
    # A run that doesn't exist, or whose tables are gone, changes nothing.
    for gone in (roll_back(state, targets(spark), 7, later), roll_back(state, targets(spark, ["part"][:0]), 1, later, "gone")):
        assert gone.batch_id is None and gone.report.isEmpty()
    assert _installed(state) == second and state.audit.batches() == [1, 2]
    undone = roll_back(state, targets(spark), run_ts=later)
    assert undone.batch_id == 3 and _installed(state) == first
    assert Counter(r.estado for r in undone.report.collect()) == {"NUEVA": 3, "ELIMINADA": 2, "EXISTENTE": 2}
    assert {r.estado for r in state.audit.read().where("batch_id = 3").collect()} == {"VIGENTE"}
    assert state.report.read().exceptAll(undone.report).isEmpty()
    # Called again for the same time, it goes on from what is done and changes nothing more.
    assert roll_back(state, targets(spark), run_ts=later).batch_id == 3 and state.audit.batches() == [1, 2, 3]
    # Without the customer table, only its policies are missing.
    fewer = roll_back(state, targets(spark, ("orders", "supplier")), 1, later.replace(day=later.day + 1))
    assert fewer.batch_id == 4 and _installed(state) == {p for p in first if p[0] != "customer"}


def test_of_two_filters_in_a_run_the_latest_is_restored(spark):
    # Made-up audit rows: one grantee has three filters in a run.
    row = lambda name, text, minute: ("p", "d", "t", "user:a", name, text, RUN_1.replace(minute=minute, tzinfo=None), 1, "stored", None)
    audit = spark.createDataFrame([row("z", "x = 9", 1), row("a", "x = 2", 5), row("b", "x = 2", 5), row("c", "x = 1", 5)], AUDIT)
    assert [(r.policy_name, r.condiciones) for r in A.policies_of_run(audit, 1).collect()] == [("b", "x = 2")]
    assert A.policies_of_run(audit).isEmpty()


def _simplified(clauses):
    """(rule_seq, clause) that stay, comparing every clause with every other."""
    has_or = lambda text: re.search(r"\bor\b", text, re.I)
    text = lambda atoms: "(" + " AND ".join(atoms) + ")"
    out = []
    for seq, atoms in clauses:
        if has_or(text(atoms)):
            covered = any(text(b) == text(atoms) and s < seq for s, b in clauses)
        else:
            covered = any((set(b) == set(atoms) and s < seq) or set(b) < set(atoms) for s, b in clauses)
        if not covered:
            out.append((seq, text(atoms)))
    return out


def test_shorter_filters(spark):
    rng = random.Random(5)
    pairs = [("a", "= 1"), ("a", "= 2"), ("b", "= 'x or y'"), ("b", "= 'señor'"), ("c", "> 3"), ("c", "> 3 OR a = 1"), ("d", "IS NULL")]
    rows = []
    for seq in range(160):
        (a, b), (c, d) = rng.choice(pairs), rng.choice(pairs)
        c, d = (c, d) if rng.random() < 0.6 else (None, None)
        rows.append((seq, "p", "d", "t", rng.choice(["u", "user:u", *"vwxyz"]), a, b, c, d))
    rows.append((999, "p", "d", "t", "empty", "a", None, None, None))
    want = {}
    for seq, *_, user, a, b, c, d in rows[:-1]:
        user = user if user.startswith("user:") else f"user:{user}"
        want.setdefault(user, []).append((seq, [f"{a} {b}"] + ([f"{c} {d}"] if c else [])))
    got = {r.usuario: (r.condiciones, r.clauses_before, r.clauses_after) for r in simplify_policies(spark.createDataFrame(rows, RULES)).collect()}
    assert set(got) == set(want)
    for user, clauses in want.items():
        stay = _simplified(clauses)
        assert got[user] == (" OR ".join(t for _, t in stay), len(clauses), len(stay))


def test_shorter_filters_of_many_pairs(spark):
    schema = "rule_seq bigint, Proyecto string, Dataset string, Tabla string, Usuario string, " + ", ".join(
        f"Dimension_{k} string, Condicion_{k} string" for k in range(1, 5)
    )
    row = lambda seq, *atoms: (seq, "p", "d", "t", "u", *[x for k in range(4) for x in ((atoms[k], "= 1") if k < len(atoms) else (None, None))])
    wide = spark.createDataFrame([row(1, "a", "b", "c", "d"), row(2, "d", "b"), row(3, "c", "a", "b"), row(4, "b", "d", "b")], schema)
    assert simplify_policies(wide).first().condiciones == "(d = 1 AND b = 1) OR (c = 1 AND a = 1 AND b = 1)"


def test_texts_of_conditions(spark):
    cases = {
        "= 'AR'": ["AR"], "='it''s'": ["it's"], " in( 'a' ,'b','a' ) ": ["a", "b"], "IN ('')": [""], "= ''''": ["'"],
        "= 'a' OR 1 = 1": None, "<> 'a'": None, "= 5": None, "IN ('a', 5)": None, "IN ()": None, "= 'a": None, "= 'a''": None,
        f"= '{'long ' * 20000}'": ["long " * 20000],
    }
    texts = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.c for r in texts.select("t", condition_texts(F.col("t")).alias("c")).collect()} == cases


def test_nearly_matching_values(spark):
    decomposed = unicodedata.normalize("NFD", "LOGÍSTICA")
    stored = ["AR", "ar", " Ar", "AR ", "A R", "LOGÍSTICA", decomposed, "", " ", None, "UY"]
    rng = random.Random(6)
    rows = [(rng.randrange(150), rng.choice(stored), rng.choice(stored), 1.0) for _ in range(500)]
    table = spark.createDataFrame(rows, "entry_id bigint, country string, Unit string, amount double")
    conditions = [("Country", "= 'AR'"), ("unit", "IN ('logística', 'ar', 'AR')"), ("country", "= ''"), ("amount", "= '1'"), ("x", "= 'AR'"), ("country", "> 'AR'"), (None, "= 'AR'")]
    given = [(k, "p", "d", "t", None, *conditions[k % 7], *conditions[(k + 1) % 7]) for k in range(9)]
    fold = lambda t: unicodedata.normalize("NFC", t).lower().strip()
    texts = {"= 'AR'": ["AR"], "IN ('logística', 'ar', 'AR')": ["logística", "ar", "AR"], "= ''": [""]}
    want = {}
    for seq, *_, d1, c1, d2, c2 in given:
        for pair, dimension, condition in ((1, d1, c1), (2, d2, c2)):
            column = {"country": 1, "unit": 2}.get((dimension or "").lower())
            for text in texts.get(condition, []) if column else []:
                for value in {r[column] for r in rows} - {None, *texts[condition]}:
                    if fold(value) == fold(text):
                        want[seq, pair, text, value] = len({r[0] for r in rows if r[column] == value})
    got = value_mismatches(table, spark.createDataFrame(given, RULES), "entry_id").collect()
    assert len(got) == len(want) and {tuple(r)[:4]: r.entries for r in got} == want
    assert value_mismatches(table, spark.createDataFrame(given[:0], RULES), "entry_id").isEmpty()
