"""Rules that miss stored values only by case, outer spaces or Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowguard.operators.rules import rule_pairs

_TEXT = r"'(?:[^']++|'')*+'"
# ``= 'text'`` or ``IN ('text', ...)``
_LISTS_TEXTS = rf"(?i)^\s*(?:=\s*{_TEXT}|in\s*\(\s*{_TEXT}(?:\s*,\s*{_TEXT})*\s*\))\s*\z"


def condition_texts(condition: Column) -> Column:
    """The different texts that ``= 'text'`` or ``IN ('text', ...)`` compares with; NULL for other conditions."""
    quoted = F.regexp_extract_all(condition, F.lit(f"({_TEXT})"), F.lit(1))
    texts = F.transform(quoted, lambda t: F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit("''"), F.lit("'")))
    return F.when(condition.rlike(_LISTS_TEXTS), F.array_distinct(texts))


def _folded(texts: str) -> Column:
    """Texts composed (NFC), lower-cased and without outer white space. Spark has no function for Unicode forms."""

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower().str.strip()

    return fold(texts)


def _cells(table: DataFrame, columns: list[str], *beside: str) -> DataFrame:
    """(column, stored_value, *beside) for every filled cell of ``columns``; names in lower case."""
    cells = F.array(*[F.struct(F.lit(c.lower()).alias("column"), F.col(c).alias("stored_value")) for c in columns])
    return table.select(*beside, F.inline(cells)).where(F.col("stored_value").isNotNull())


def value_mismatches(table: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(rule_seq, pair, rule_value, stored_value, entries) for values of ``table`` that a rule nearly names.

    ``rules`` are rule rows on this table. ``entries`` counts the different
    ``key`` values with exactly the stored value. Only columns that rules compare
    with texts are read. Different values are compared first; only those found
    are then counted, so the keys of all other rows are never shuffled.
    """
    text_columns = {f.name.lower(): f.name for f in table.schema.fields if isinstance(f.dataType, StringType)}
    pairs = rule_pairs(rules).select("rule_seq", "pair", F.lower("dimension").alias("column"), condition_texts(F.col("condicion")).alias("texts"))
    pairs = pairs.where(F.col("column").isin(*text_columns) & F.col("texts").isNotNull())
    used = sorted(text_columns[r[0]] for r in pairs.select("column").distinct().collect())
    if not used:
        return table.sparkSession.createDataFrame([], "rule_seq bigint, pair int, rule_value string, stored_value string, entries bigint")
    named = pairs.withColumn("rule_value", F.explode("texts"))
    named = named.join(named.select("rule_value").distinct().withColumn("folded", _folded("rule_value")), "rule_value")
    stored = _cells(table, used).distinct().withColumn("folded", _folded("stored_value"))
    missed = named.join(stored, ["column", "folded"]).where(~F.array_contains("texts", F.col("stored_value")))
    cells = _cells(table, used, key).join(missed.select("column", "stored_value").distinct(), ["column", "stored_value"], "left_semi")
    counts = cells.groupBy("column", "stored_value").agg(F.countDistinct(key).alias("entries"))
    return missed.join(counts, ["column", "stored_value"]).select("rule_seq", "pair", "rule_value", "stored_value", "entries")
