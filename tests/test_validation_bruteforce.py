"""Atom validation and rule issues against a plain-Python reading of the same rules."""

from __future__ import annotations

import re

from rowguard.operators import rules as R
from rowguard.plans.warehouse import Warehouse


def python_reasons(dim: str, cond: str, cols: set[str]) -> set[str]:
    atom = f"{dim} {cond}"
    bare = re.sub(r"'[^']*'", " ", atom)
    out = set()
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", dim) and dim.lower() not in cols:
        out.add("unknown_column")
    if "--" in bare or "/*" in bare:
        out.add("comment")
    if ";" in bare:
        out.add("statement_break")
    depth, broken = 0, False
    for ch in bare:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            broken = broken or depth < 0
    if broken or depth != 0:
        out.add("parenthesis")
    if re.search(r"(?i)\b(select|reflect|java_method)\b", bare):
        out.add("subquery_or_call")
    return out


def test_atom_validation_matches_python(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.1")
    cols: dict = {}
    for t in w.targets().collect():
        cols.setdefault((t.proyecto, t.dataset, t.tabla), set()).update(c.lower() for c in t.column_names)
    for version in (1, 2, 3):
        rules = w.rules(version)
        want = set()
        for r in rules.collect():
            key = (r.Proyecto, r.Dataset, r.Tabla)
            if key not in cols:
                continue
            for i in (1, 2):
                d, c = r[f"Dimension_{i}"], r[f"Condicion_{i}"]
                if d is not None and c is not None:
                    want |= {(r.rule_seq, i, why) for why in python_reasons(d, c, cols[key])}
        got = {(r.rule_seq, r.pair, r.reason) for r in R.atom_validation(rules, w.targets()).collect()}
        assert got == want


def test_rule_issues_match_python(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.1")
    keys = {(t.proyecto, t.dataset, t.tabla) for t in w.targets().collect()}
    rules = w.rules(1)
    rows = rules.collect()

    def filled(v):
        return v is not None and v != ""

    def user(u):
        return u if u.startswith("user:") else "user:" + u

    names: dict = {}
    for r in rows:
        if all(filled(r[c]) for c in ("Proyecto", "Dataset", "Tabla", "Usuario")) and (r.Proyecto, r.Dataset, r.Tabla) in keys:
            u = user(r.Usuario)
            name = re.sub(r"[^a-zA-Z0-9_]", "_", f"rls_{r.Proyecto}_{r.Dataset}_{r.Tabla}_{u}")
            names.setdefault((r.Proyecto, r.Dataset, r.Tabla, name), set()).add(u)
    want = set()
    for r in rows:
        complete = all(filled(r[c]) for c in ("Proyecto", "Dataset", "Tabla", "Usuario"))
        exists = (r.Proyecto, r.Dataset, r.Tabla) in keys
        pairs = [(r.Dimension_1, r.Condicion_1), (r.Dimension_2, r.Condicion_2)]
        if not complete:
            want.add((r.rule_seq, "incomplete_key"))
        if complete and not exists:
            want.add((r.rule_seq, "missing_table"))
        if any((d is None) != (c is None) for d, c in pairs):
            want.add((r.rule_seq, "half_pair"))
        if complete and not any(d is not None and c is not None for d, c in pairs):
            want.add((r.rule_seq, "no_atoms"))
        if complete and exists:
            name = re.sub(r"[^a-zA-Z0-9_]", "_", f"rls_{r.Proyecto}_{r.Dataset}_{r.Tabla}_{user(r.Usuario)}")
            if len(names[(r.Proyecto, r.Dataset, r.Tabla, name)]) > 1:
                want.add((r.rule_seq, "name_collision"))
    got = {(r.rule_seq, r.issue) for r in R.rule_issues(rules, w.targets()).collect()}
    assert got == want
