"""Many filters tested together give what Spark gives for each of them alone."""

from __future__ import annotations

import random
import re

import numpy as np
from rowguard.operators.access import visible_counts

SCHEMA = "k int, a string, b string, x double, day timestamp"


def _table(spark, n=300):
    rng = random.Random(5)
    texts = ["AR", "ar", "UY ", "", ") OR (", "x AND y", "ñ", None]
    rows = [(k, rng.choice(texts), f"v{rng.randrange(40)}", rng.choice([None, float("nan"), -1.5, 0.0, 7.0, 900.0])) for k in range(n)]
    return spark.createDataFrame(rows, "k int, a string, b string, x double").selectExpr(
        "*", "timestamp'2026-01-01' + make_interval(0, 0, 0, k) AS day"
    )


def _small_batches(spark):
    """Batches of a few rows, so that one value's rows come in several."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    return lambda: spark.conf.set(name, before)


def test_counts_of_many_grantees_share_their_conditions(spark):
    texts = [None if k % 11 == 0 else f"v{k % 7}" for k in range(300)]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k bigint, t string").repartition(3)
    conditions = {f"t = 'v{n}'": lambda k, t, n=n: t == f"v{n}" for n in range(5)} | {
        "t IN ('v1', 'v6', 'none')": lambda k, t: t in ("v1", "v6"),
        "k < 130": lambda k, t: k < 130,
        "t = 'v2' AND k >= 64": lambda k, t: t == "v2" and k >= 64,
        "nope = 1": lambda k, t: False,
        "coalesce(t, 'x') = 'x'": lambda k, t: t is None,
    }
    names = list(conditions)
    grants = {f"g{n:02}": sorted({names[n % 10], names[n * 3 % 10], names[n // 3 % 10]}) for n in range(30)} | {"none": []}
    counts = visible_counts(df, grants)
    want = {g: (sum(any(conditions[c](*row) for c in own) for row in enumerate(texts)), 300) for g, own in grants.items()}
    assert {r.usuario: (r.visible_rows, r.total_rows) for r in counts.collect()} == want
    assert {tuple(r)[1:] for r in visible_counts(df.limit(0), grants).collect()} == {(0, 0)}

    def aggregates(grants):
        return len(re.findall(r"\b(?:sum|count)\(", visible_counts(df, grants)._jdf.queryExecution().optimizedPlan().toString()))

    assert aggregates({"all": names}) == aggregates({"all": names, **{f"g{n}": names[:5] for n in range(9)}})
