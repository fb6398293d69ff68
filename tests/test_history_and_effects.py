"""Repaired audit logs, past exposure, effects of rules and filters turned back into rules, against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from rowguard.operators import audit as A
from rowguard.operators.clause_index import visible_by_index
from rowguard.operators.rules import with_clauses, with_grantee
from rowguard.plans.secure_reports import exposure, rule_effects
from rowguard.schemas import AUDIT, RULES
from rowguard.sources.tables import read_audit

HOUR = dt.timedelta(hours=1)
DAY_1 = dt.datetime(2026, 3, 1, 2)


def _repaired(rows):
    """The repaired log as plain tuples, walking each stored batch in time order."""
    rows = {(*r[:7], r[7]) for r in rows}
    runs = []
    for old in sorted({r[7] for r in rows}):
        last = None
        for row in sorted((r for r in rows if r[7] == old), key=lambda r: r[6]):
            if last is None or row[6] - last > 12 * HOUR:
                runs.append((row[6], old, []))
            runs[-1][2].append(row)
            last = row[6]
    out = Counter()
    for number, (_, old, own) in enumerate(sorted(runs, key=lambda r: r[:2]), 1):
        for p, d, t, u, name, cond, fecha, _ in own:
            digest = hashlib.sha256(f"{p}|{d}|{u}|{cond}".encode()).hexdigest()
            out[p, d, t, u, name, cond, fecha, number, digest, "VIGENTE" if number == len(runs) else "DEPRECADO", old] += 1
    return out


def test_audit_repair(spark, sf01, odd):
    row = lambda user, hours, batch: ("p", "d", "t", user, "n", "x = 1", DAY_1 + hours * HOUR, batch, "stored", None)
    made_up = [row("a", 0, 7), row("a", 0, 7), row("b", 12, 7), row("c", 24.01, 7), row("a", 24.01, 2), row("a", 900, 1), row("d", 5, 9)]
    for audit in (spark.createDataFrame(made_up, AUDIT), read_audit(spark, sf01), read_audit(spark, odd)):
        fixed = A.repaired(audit)
        assert Counter(map(tuple, fixed.collect())) == _repaired(map(tuple, audit.collect()))
        again = A.repaired(fixed.drop("old_batch_id")).drop("old_batch_id")
        assert again.exceptAll(fixed.drop("old_batch_id")).isEmpty() and again.count() == fixed.count()


def _ledger(spark, n=400):
    rng = random.Random(3)
    rows = [(k, rng.choice(["AR", "UY", "ar", None]), rng.randrange(100), DAY_1 + rng.randrange(200) * HOUR) for k in range(n)]
    return rows + rows[:40], spark.createDataFrame(rows + rows[:40], "entry_id bigint, country string, amount int, ingested_at timestamp")


TESTS = {
    "country = 'AR'": lambda r: r[1] == "AR",
    "(amount > 50)": lambda r: r[2] > 50,
    "(amount > 50 AND country <> 'AR')": lambda r: r[2] > 50 and r[1] not in ("AR", None),
    "amount < 0": lambda r: False,
    "nope = 1": lambda r: False,
}


def test_exposure_matches_checking_every_run(spark):
    rows, ledger = _ledger(spark)
    rng = random.Random(4)
    starts = [DAY_1 + k * 30 * HOUR for k in range(6)]
    filters = [(u, rng.choice(list(TESTS)), run) for u in "abcd" for run in range(1, 7) if rng.random() < 0.7 for _ in range(2)]
    filters.append(("e", "nope = 1", 2))
    got = exposure(ledger, spark.createDataFrame(filters, "usuario string, condiciones string, batch_id bigint"), starts[1:])
    want = {}
    for user in {f[0] for f in filters}:
        own = [(TESTS[t], run) for u, t, run in filters if u == user]
        ever = {r[0] for r in rows for test, run in own if test(r) and (run == 6 or r[3] < starts[run])}
        now = {r[0] for r in rows for test, run in own if run == 6 and test(r)}
        want[user] = (len(ever), len(now), len(ever - now))
    assert {r.usuario: tuple(r)[1:] for r in got.collect()} == want
    doubled = spark.createDataFrame(filters * 2, "usuario string, condiciones string, batch_id bigint")
    assert sorted(exposure(ledger, doubled, starts[1:]).collect()) == sorted(got.collect())


def test_deleting_a_rule_hides_its_only_matches(spark):
    rows, ledger = _ledger(spark)
    rules = [(k, user, text) for k, (user, text) in enumerate((u, t) for u in "ab" for t in TESTS)] + [(50, "a", "country = 'AR'"), (51, "c", "amount < 9")]
    tests = TESTS | {"amount < 9": lambda r: r[2] < 9}
    got = {r.rule_seq: tuple(r) for r in rule_effects(ledger, spark.createDataFrame(rules, "rule_seq bigint, usuario string, clause string")).collect()}
    sees = lambda own: {r[0] for r in rows for _, _, t in own if tests[t](r)}
    for rule in rules:
        mine = [r for r in rules if r[1] == rule[1]]
        assert got[rule[0]] == (*rule, len(sees([rule])), len(sees(mine) - sees([r for r in mine if r != rule])))


def test_index_counts_what_filters_show(spark):
    rng = random.Random(9)
    rows = [(k, rng.randrange(30), rng.choice(["A", "B", "it's", None]), float(rng.randrange(90))) for k in range(900)]
    table = spark.createDataFrame(rows, "id bigint, Key int, kind string, price double")
    pairs = [("Key", "= {}"), ("kind", "= 'A'"), ("kind", "= 'it''s'"), ("price", "< 40"), ("price", "= 7"), ("kind", "= 'B' OR Key = 3"),
             ("key", "IN (1, 2)"), ("Key", "= '5'"), ("nope", "= 1"), ("Key", "= 007"), ("kind", "IS NULL")]
    rules = []
    for k in range(150):
        (a, b), (c, d) = rng.sample(pairs, 2)
        second = (c, d.format(rng.randrange(30))) if k % 3 else (None, None)
        rules.append((k, "p", "d", "t", f"u{rng.randrange(12)}", a, b.format(rng.randrange(30)), *second))
    table_rules = with_clauses(with_grantee(spark.createDataFrame(rules, RULES)))
    got = {r.usuario: r.visible for r in visible_by_index(table, table_rules).collect()}
    want = {}
    for user in {r.usuario for r in table_rules.select("usuario").collect()}:
        texts = [r.clause for r in table_rules.where(F.col("usuario") == user).collect() if "nope" not in r.clause]
        want[user] = table.where(" OR ".join(texts)).count() if texts else 0
    assert got == want
