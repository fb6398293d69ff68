"""Shorter filters that grant the same rows.

A clause is a set of atoms joined by AND. Joined by OR, a clause adds nothing
beside one with fewer of the same atoms: ``(a)`` already grants all that
``(a AND b)`` does. So for each clause the smaller sets of its atoms are looked
up among the clauses of its policy, by an ordinary equi-join. Clauses are never
compared in pairs, however many a policy has. A clause of n atoms has 2^n
smaller sets, which is few because a rule row has few pairs of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.rules import with_clauses, with_grantee
from rowguard.schemas import KEY3, KEY4

# The word OR, which binds weaker than the AND between atoms: such a clause isn't a plain set of atoms.
_OR = r"(?iU)\bor\b"


def _smaller_sets(atoms: Column) -> Column:
    """All subsets of a sorted array but itself and the empty one, each sorted."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(atoms, none, lambda sets, x: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(x)))))
    return F.filter(every, lambda s: (F.size(s) > 0) & (F.size(s) < F.size(atoms)))


def simplify_policies(rules: DataFrame) -> DataFrame:
    """One filter for each table and grantee of ``rules`` without the clauses that others cover.

    Of clauses with the same atoms the first by ``rule_seq`` stays. A clause that
    contains the word OR is left out only for an earlier one with the same text.
    """
    own = with_clauses(with_grantee(rules)).where(F.col("clause").isNotNull())
    own = own.select(
        *[F.col(c.capitalize()).alias(c) for c in KEY3], "usuario", "rule_seq", "clause",
        F.when(F.col("clause").rlike(_OR), F.array("clause")).otherwise(F.array_sort(F.array_distinct("atoms"))).alias("atoms"),
    )
    first = own.groupBy(*KEY4, "atoms").agg(
        F.min("rule_seq").alias("rule_seq"), F.min_by("clause", "rule_seq").alias("clause"), F.count(F.lit(1)).alias("copies")
    )
    wider = first.select(*KEY4, "atoms", F.explode(_smaller_sets(F.col("atoms"))).alias("fewer"))
    sets = first.select(*KEY4, F.col("atoms").alias("fewer"))
    covered = wider.join(sets, [*KEY4, "fewer"], "left_semi").select(*KEY4, "atoms").distinct()
    marked = first.join(covered.withColumn("covered", F.lit(True)), [*KEY4, "atoms"], "left")
    marked = marked.withColumn("kept", F.when(F.col("covered").isNull(), F.col("clause")))
    return marked.groupBy(*KEY4).agg(
        F.expr("listagg(kept, ' OR ') WITHIN GROUP (ORDER BY rule_seq)").alias("condiciones"),
        F.sum("copies").alias("clauses_before"), F.count("kept").alias("clauses_after"),
    )
