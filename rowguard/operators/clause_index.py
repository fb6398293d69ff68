"""Which grantees see how many rows, through an index of rules by the value they ask for.

Large rule sets mostly grant single values: ``customer = 17``, perhaps with a few
more comparisons. Testing every rule on every row then costs rules times rows. Here
such rules form an index by column and value, which rows are joined with, and their
other comparisons are tested on the rows that they meet. Rules of any other form are
tested as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

from rowguard.operators.access import check_filters

# An atom that compares a column with one value, and so means the same within any AND.
_TEXT = r"^([A-Za-z_]\w*) (=|<|<=|>|>=|<>) '([^'\\]*)'\z"
_NUMBER = r"^([A-Za-z_]\w*) (=|<|<=|>|>=|<>) (-?\d{1,18}(?:\.\d{1,9})?)\z"
_WHOLE = r"^-?\d+\z"
# Holds every whole number of a column and every number of such an atom.
_EXACT = "decimal(28,9)"


def _columns(df: DataFrame, *kinds: type) -> list[str]:
    return [f.name.lower() for f in df.schema.fields if type(f.dataType) in kinds]


def indexed_rules(rules: DataFrame, df: DataFrame) -> DataFrame:
    """(usuario, column, value, comparisons) of rules with ``atoms`` and ``clause``.

    ``column`` and ``value`` are those of the first atom that asks for one value
    of a text or whole-number column of ``df``, and ``comparisons`` are all atoms in
    parts. If there is no such atom, or another one is no comparison that fits its
    column, ``column`` is empty and ``value`` is the clause.
    """
    texts, whole = _columns(df, StringType), _columns(df, ShortType, IntegerType, LongType)
    numbers = whole + _columns(df, FloatType, DoubleType)

    def parts(atom: Column) -> Column:
        text = F.lower(F.regexp_extract(atom, _TEXT, 1)).isin(texts)
        number = F.lower(F.regexp_extract(atom, _NUMBER, 1)).isin(numbers)
        part = lambda k: F.when(text, F.regexp_extract(atom, _TEXT, k)).when(number, F.regexp_extract(atom, _NUMBER, k))
        return F.struct(F.lower(part(1)).alias("column"), part(2).alias("operator"), part(3).alias("value"))

    asks = lambda c: (c["operator"] == "=") & (c["column"].isin(texts) | c["column"].isin(whole) & c["value"].rlike(_WHOLE))
    compared = rules.select("usuario", "clause", F.transform("atoms", parts).alias("comparisons"))
    first = F.when(F.forall("comparisons", lambda c: c["column"].isNotNull()), F.try_element_at(F.filter("comparisons", asks), F.lit(1)))
    value = F.when(F.col("first.column").isin(whole), F.col("first.value").try_cast("bigint").cast("string")).otherwise(F.col("first.value"))
    return compared.withColumn("first", first).select(
        "usuario",
        F.coalesce("first.column", F.lit("")).alias("column"),
        F.when(F.col("first").isNull(), F.col("clause")).otherwise(value).alias("value"),
        F.when(F.col("first").isNotNull(), F.col("comparisons")).alias("comparisons"),
    )


def _holds(df: DataFrame, comparison: Column) -> Column:
    """Whether a comparison of an indexed rule is true for ``row``."""
    operator, value = comparison["operator"], comparison["value"]
    order = F.lit(None).cast("int")
    for kinds, kind in (((StringType,), "string"), ((ShortType, IntegerType, LongType), _EXACT), ((FloatType, DoubleType), "double")):
        own = F.lit(None).cast(kind)
        for c in _columns(df, *kinds):
            own = F.when(comparison["column"] == c, F.col("row")[c].cast(kind)).otherwise(own)
        asked = value.try_cast(kind)
        order = F.coalesce(order, F.when(own < asked, -1).when(own == asked, 0).when(own > asked, 1))
    return (
        F.when(operator == "=", order == 0).when(operator == "<>", order != 0).when(operator == "<", order < 0)
        .when(operator == "<=", order <= 0).when(operator == ">", order > 0).otherwise(order >= 0)
    )


def visible_by_index(df: DataFrame, rules: DataFrame) -> DataFrame:
    """(usuario, visible): how many rows of ``df`` at least one rule of each grantee is true for.

    ``rules`` has usuario, atoms and clause. The driver gets the different clauses
    that have no place in the index, if any, and no others.
    """
    rules = rules.where("clause is not null")
    indexed = indexed_rules(rules, df).distinct()
    others = indexed.where("column = ''").select("value").distinct()
    texts = [] if others.isEmpty() else [r[0] for r in others.collect()]
    verdict = check_filters(df, texts)
    met = [F.struct(F.lit("").alias("column"), F.when(F.expr(t), F.lit(t)).alias("value")) for t in sorted(texts) if verdict[t] is None]
    values = [
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in _columns(df, StringType, ShortType, IntegerType, LongType)
    ]
    compared = _columns(df, StringType, ShortType, IntegerType, LongType, FloatType, DoubleType)
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(c) for c in compared]).alias("row")
    rows = df.select(F.monotonically_increasing_id().alias("id"), row, F.array(*values, *met).alias("keys"))
    asked = F.broadcast(indexed.select("column").distinct())
    keys = rows.select("id", "row", F.inline("keys")).where("value is not null").join(asked, "column", "left_semi")
    pairs = keys.join(indexed, ["column", "value"])
    pairs = pairs.where(F.col("comparisons").isNull() | F.forall("comparisons", lambda c: _holds(df, c)))
    counts = pairs.select("usuario", "id").distinct().groupBy("usuario").agg(F.count(F.lit(1)).alias("visible"))
    everyone = rules.select("usuario").distinct()
    return everyone.join(counts, "usuario", "left").select("usuario", F.coalesce("visible", F.lit(0)).alias("visible"))
