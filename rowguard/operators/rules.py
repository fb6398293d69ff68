"""Operators on loaded rule rows: keys, grantees, pairs, atoms, clauses and checks.

A rule row holds a table key (Proyecto, Dataset, Tabla), a grantee (Usuario)
and numbered pairs of a left side (Dimension_i) and an operator with its
operand (Condicion_i). A complete pair gives one atom ``dimension condicion``;
a row's atoms ANDed and parenthesised give its clause.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions import grantee, present, sanitize_identifier
from rowguard.schemas import RULE_TEXT


def pair_columns(columns: list[str]) -> list[tuple[int, str, str | None]]:
    """(pair number, dimension column, condition column or None), in column order.

    Any column whose name starts with ``dimension_`` (any case) opens a pair;
    its partner is the ``condicion_`` column (any case) with the same suffix.
    """
    by_lower = {c.lower(): c for c in columns}
    pairs = []
    for pos, c in enumerate(columns):
        if c.lower().startswith("dimension_"):
            suffix = c.split("_")[-1]
            partner = by_lower.get(f"condicion_{suffix.lower()}")
            number = int(suffix) if suffix.isdigit() else pos
            pairs.append((number, c, partner))
    return pairs


def _cond(df: DataFrame, name: str | None) -> Column:
    return F.col(name) if name else F.lit(None).cast("string")


def complete_key(rules: DataFrame) -> DataFrame:
    """Rule rows whose Proyecto, Dataset, Tabla and Usuario are all filled."""
    cond = present("Proyecto") & present("Dataset") & present("Tabla") & present("Usuario")
    return rules.where(cond)


def with_grantee(rules: DataFrame) -> DataFrame:
    """Add ``usuario``, the installed grantee form of Usuario.

    The raw spelling is kept as ``raw_usuario`` so the two can coexist under
    Spark's case-insensitive name resolution.
    """
    return rules.withColumnRenamed("Usuario", "raw_usuario").withColumn("usuario", grantee("raw_usuario"))


def named_tables(rules: DataFrame) -> DataFrame:
    """Distinct table keys a rule version names (all three parts filled)."""
    return (
        rules.where(present("Proyecto") & present("Dataset") & present("Tabla"))
        .select(
            F.col("Proyecto").alias("proyecto"),
            F.col("Dataset").alias("dataset"),
            F.col("Tabla").alias("tabla"),
        )
        .distinct()
    )


def target_keys(targets: DataFrame) -> DataFrame:
    """Distinct table keys of the catalog of existing tables, broadcast when small."""
    return targets.select("proyecto", "dataset", "tabla").distinct()


def rules_existing_tables(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Complete rule rows whose table key equals an existing table exactly.

    A semi join against the (small, metadata-sized) target catalog; the
    planner broadcasts it when its size estimate allows.
    """
    t = target_keys(targets).select(
        F.col("proyecto").alias("_p"), F.col("dataset").alias("_d"), F.col("tabla").alias("_t")
    )
    cond = (F.col("Proyecto") == F.col("_p")) & (F.col("Dataset") == F.col("_d")) & (F.col("Tabla") == F.col("_t"))
    return complete_key(rules).join(t, cond, "left_semi")


def rule_pairs(rules: DataFrame) -> DataFrame:
    """One row per (rule row, pair): rule_seq, pair, dimension, condicion (NULLs kept)."""
    pairs = pair_columns(rules.columns)
    arr = F.array(
        *[
            F.struct(F.lit(n).cast("int").alias("pair"), F.col(d).alias("dimension"), _cond(rules, c).alias("condicion"))
            for n, d, c in pairs
        ]
    )
    return rules.select("rule_seq", F.inline(arr))


def atoms_column(rules: DataFrame) -> Column:
    """Array of a row's atoms in pair order; half-filled pairs give nothing."""
    items = []
    for _, d, c in pair_columns(rules.columns):
        cond = _cond(rules, c)
        items.append(F.when(F.col(d).isNotNull() & cond.isNotNull(), F.concat(F.col(d), F.lit(" "), cond)))
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def clause_of(atoms: Column) -> Column:
    """``(a1 AND a2)`` from an atom array; NULL when it is empty."""
    return F.when(F.size(atoms) > 0, F.concat(F.lit("("), F.array_join(atoms, " AND "), F.lit(")")))


def with_clauses(rules: DataFrame) -> DataFrame:
    """Add ``atoms`` (array) and ``clause`` (string or NULL) to rule rows."""
    return rules.withColumn("atoms", atoms_column(rules)).withColumn("clause", clause_of(F.col("atoms")))


def rule_atoms(rules: DataFrame) -> DataFrame:
    """One row per atom: rule_seq, pair, atom (text exactly as stored)."""
    return (
        rule_pairs(rules)
        .where(F.col("dimension").isNotNull() & F.col("condicion").isNotNull())
        .select("rule_seq", "pair", F.concat("dimension", F.lit(" "), "condicion").alias("atom"))
    )


def rule_clauses(rules: DataFrame) -> DataFrame:
    """One row per rule row with atoms: rule_seq, natoms, clause."""
    return (
        with_clauses(rules)
        .where(F.col("clause").isNotNull())
        .select("rule_seq", F.size("atoms").cast("int").alias("natoms"), "clause")
    )


def grantee_normalize(rules: DataFrame) -> DataFrame:
    """Each distinct filled Usuario spelling with its installed form."""
    return (
        rules.where(present("Usuario"))
        .select("Usuario")
        .distinct()
        .select(F.col("Usuario"), grantee("Usuario").alias("usuario"))
    )


def rules_without_atoms(rules: DataFrame) -> DataFrame:
    """Grantee groups whose rows hold no complete pair, with their row count."""
    r = with_clauses(with_grantee(complete_key(rules)))
    return (
        r.groupBy(
            F.col("Proyecto").alias("proyecto"), F.col("Dataset").alias("dataset"), F.col("Tabla").alias("tabla"), "usuario"
        )
        .agg(F.count(F.lit(1)).alias("nrows"), F.count("clause").alias("_with"))
        .where(F.col("_with") == 0)
        .drop("_with")
    )


def grantee_spelling_merges(rules: DataFrame) -> DataFrame:
    """Grantees reached by two or more distinct spellings on one table."""
    r = with_grantee(complete_key(rules))
    return (
        r.groupBy(
            F.col("Proyecto").alias("proyecto"), F.col("Dataset").alias("dataset"), F.col("Tabla").alias("tabla"), "usuario"
        )
        .agg(F.array_sort(F.collect_set("raw_usuario")).alias("spellings"), F.count(F.lit(1)).alias("nrows"))
        .where(F.size("spellings") >= 2)
    )


def rules_duplicate_rows(rules: DataFrame) -> DataFrame:
    """Sets of rule rows equal in all eight text columns (NULL equals NULL)."""
    return (
        rules.groupBy(*RULE_TEXT)
        .agg(F.min("rule_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies", *RULE_TEXT)
    )


def rule_version_diff(rules: DataFrame, version_a: int, version_b: int) -> DataFrame:
    """Rule contents whose multiplicity differs between two versions.

    ``rules`` carries a ``version`` column. One aggregation over both versions
    (grouping treats NULL as equal to NULL), no join.
    """
    both = rules.where(F.col("version").isin(version_a, version_b))
    counts = both.groupBy(*RULE_TEXT).agg(
        F.sum(F.when(F.col("version") == version_a, 1).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("version") == version_b, 1).otherwise(0)).alias("b"),
    )
    return counts.where(F.col("a") != F.col("b")).select(
        *RULE_TEXT,
        F.when(F.col("b") > F.col("a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("b") - F.col("a")).cast("long").alias("n"),
    )


def policy_name_of(proyecto, dataset, tabla, usuario) -> Column:
    """``rls_<proyecto>_<dataset>_<tabla>_<usuario>``, sanitised."""
    return sanitize_identifier(F.concat_ws("_", F.lit("rls"), proyecto, dataset, tabla, usuario))


def rule_issues(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """(rule_seq, issue) for every rule row a sync skips, weakens or overwrites.

    incomplete_key, missing_table, half_pair, no_atoms and name_collision.
    """
    pairs = pair_columns(rules.columns)
    complete = present("Proyecto") & present("Dataset") & present("Tabla") & present("Usuario")
    half = F.lit(False)
    full = F.lit(False)
    for _, d, c in pairs:
        cond = _cond(rules, c)
        half = half | (F.col(d).isNull() != cond.isNull())
        full = full | (F.col(d).isNotNull() & cond.isNotNull())

    t = target_keys(targets).select(
        F.col("proyecto").alias("_p"), F.col("dataset").alias("_d"), F.col("tabla").alias("_t"), F.lit(True).alias("_exists")
    )
    on = (F.col("Proyecto") == F.col("_p")) & (F.col("Dataset") == F.col("_d")) & (F.col("Tabla") == F.col("_t"))
    r = (
        rules.join(t, on, "left")
        .select(
            "rule_seq", *RULE_TEXT,
            complete.alias("complete"),
            F.coalesce(F.col("_exists"), F.lit(False)).alias("exists"),
            half.alias("half"),
            full.alias("full"),
        )
        .withColumn("usuario", grantee("Usuario"))
        .withColumn("policy_name", policy_name_of(F.col("Proyecto"), F.col("Dataset"), F.col("Tabla"), F.col("usuario")))
    )
    # Distinct grantees per (table, policy name) among complete rows on existing tables.
    shared = (
        r.where(F.col("complete") & F.col("exists"))
        .groupBy("Proyecto", "Dataset", "Tabla", "policy_name")
        .agg(F.countDistinct("usuario").alias("_ng"))
        .where(F.col("_ng") > 1)
        .select(
            F.col("Proyecto").alias("_cp"), F.col("Dataset").alias("_cd"), F.col("Tabla").alias("_ct"),
            F.col("policy_name").alias("_cn"), F.lit(True).alias("_collides"),
        )
    )
    on2 = (
        (F.col("Proyecto") == F.col("_cp")) & (F.col("Dataset") == F.col("_cd"))
        & (F.col("Tabla") == F.col("_ct")) & (F.col("policy_name") == F.col("_cn"))
    )
    r = r.join(shared, on2, "left")
    issues = F.array(
        F.when(~F.col("complete"), F.lit("incomplete_key")),
        F.when(F.col("complete") & ~F.col("exists"), F.lit("missing_table")),
        F.when(F.col("half"), F.lit("half_pair")),
        F.when(F.col("complete") & ~F.col("full"), F.lit("no_atoms")),
        F.when(F.col("complete") & F.col("exists") & F.coalesce(F.col("_collides"), F.lit(False)), F.lit("name_collision")),
    )
    return r.select("rule_seq", F.explode(F.array_compact(issues)).alias("issue"))


# Words that let a filter read other data or call into the JVM.
FORBIDDEN_WORDS = ["select", "reflect", "java_method"]

_IDENT = r"^[A-Za-z_][A-Za-z0-9_]*\z"


def outside_quotes(text: Column) -> Column:
    """Text with a space for every quoted run ('...'); '' inside stays quoted."""
    return F.regexp_replace(text, r"'[^']*'", " ")


def brackets_unbalanced(text: Column) -> Column:
    """True when, left to right, a ')' has no open '(' or a '(' stays open."""
    chars = F.split(F.regexp_replace(text, r"[^()]", ""), "")
    init = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("broken"))

    def step(acc, ch):
        depth = acc["depth"] + F.when(ch == "(", 1).when(ch == ")", -1).otherwise(0)
        return F.struct(depth.alias("depth"), (acc["broken"] | (depth < 0)).alias("broken"))

    folded = F.aggregate(chars, init, step)
    return folded["broken"] | (folded["depth"] != 0)


def atom_validation(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """(rule_seq, pair, reason, atom) for atoms that name unknown columns or escape their clause.

    Checked on atoms of rows whose table exists: unknown_column, comment,
    statement_break, parenthesis and subquery_or_call. An atom may have
    several reasons.
    """
    pairs = pair_columns(rules.columns)
    cols = (
        targets.select(
            F.col("proyecto").alias("_p"), F.col("dataset").alias("_d"), F.col("tabla").alias("_t"),
            F.transform("column_names", lambda c: F.lower(c)).alias("_cols"),
        )
        .groupBy("_p", "_d", "_t")
        .agg(F.array_distinct(F.flatten(F.collect_list("_cols"))).alias("_cols"))
    )
    on = (F.col("Proyecto") == F.col("_p")) & (F.col("Dataset") == F.col("_d")) & (F.col("Tabla") == F.col("_t"))
    arr = F.array(
        *[
            F.struct(F.lit(n).cast("int").alias("pair"), F.col(d).alias("dimension"), _cond(rules, c).alias("condicion"))
            for n, d, c in pairs
        ]
    )
    atoms = (
        rules.join(cols, on, "inner")
        .select("rule_seq", "_cols", F.inline(arr))
        .where(F.col("dimension").isNotNull() & F.col("condicion").isNotNull())
        .withColumn("atom", F.concat("dimension", F.lit(" "), "condicion"))
        .withColumn("_bare", outside_quotes(F.col("atom")))
    )
    words = "|".join(re.escape(w) for w in FORBIDDEN_WORDS)
    reasons = F.array(
        F.when(
            F.col("dimension").rlike(_IDENT) & ~F.array_contains("_cols", F.lower("dimension")),
            F.lit("unknown_column"),
        ),
        F.when(F.col("_bare").contains("--") | F.col("_bare").contains("/*"), F.lit("comment")),
        F.when(F.col("_bare").contains(";"), F.lit("statement_break")),
        F.when(brackets_unbalanced(F.col("_bare")), F.lit("parenthesis")),
        F.when(F.col("_bare").rlike(rf"(?i)\b({words})\b"), F.lit("subquery_or_call")),
    )
    return atoms.select("rule_seq", "pair", F.explode(F.array_compact(reasons)).alias("reason"), "atom")
