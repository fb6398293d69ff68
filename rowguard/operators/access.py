"""Apply installed row access policies to protected tables.

A grantee sees a row when at least one of its policies on the table is true
for the row; false and NULL hide it, and a grantee without a policy sees
nothing. Filter text is Spark SQL. Only the text (a few kilobytes per
grantee) reaches the driver; it becomes one ordinary Catalyst ``Filter`` or
projection, so pushdown, pruning and whole-stage codegen apply and protected
rows never leave the executors.

Filter text is analysed against the table's schema before use: text that
does not parse, names unknown columns, is not boolean, or calls into the JVM
or runs a subquery grants nothing and is reported by ``unusable_filters``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rowguard.schemas import USER_PREFIX

# Expressions that read other data or call into the JVM, as the analysed filter names them.
_OUTSIDE = ("CallMethodViaReflection", "TryReflect", "ScalarSubquery", "Exists", "ListQuery", "LateralSubquery")
_FORBIDDEN = re.compile(r"\b(select|reflect|try_reflect|java_method)\b", re.IGNORECASE)
_QUOTED = re.compile(r"'[^']*'")


def as_grantee(user: str) -> str:
    """Installed grantee form of a user name."""
    return user if user.startswith(USER_PREFIX) else USER_PREFIX + user


def table_policies(catalog: DataFrame, table: Sequence[str]) -> DataFrame:
    """Catalog rows on one table (exact key match)."""
    p, d, t = table
    return catalog.where((F.col("proyecto") == p) & (F.col("dataset") == d) & (F.col("tabla") == t))


def grants_by_grantee(policies: DataFrame) -> dict[str, list[str]]:
    """{usuario: [distinct filter texts]} for a set of policies (metadata-sized)."""
    rows = policies.select("usuario", "condiciones").distinct().collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        if r["condiciones"] is not None:
            out.setdefault(r["usuario"], []).append(r["condiciones"])
    for v in out.values():
        v.sort()
    return out


def _forbidden(text: str) -> str | None:
    """'subquery_or_call' for text that could read other data or call into the JVM."""
    return "subquery_or_call" if _FORBIDDEN.search(_QUOTED.sub("", text)) else None


def _condition(filtered: DataFrame):
    """The analysed condition of a frame that ``where`` was applied to last.

    A projection stands above the filter where it reads a column that the frame no longer has.
    """
    plan = filtered._jdf.queryExecution().analyzed()
    while plan.nodeName() != "Filter":
        plan = plan.children().head()
    return plan.condition()


def _reaches_outside(filtered: DataFrame) -> bool:
    """Whether a filter holds a subquery or calls a JVM method by name, however it is written."""
    condition = _condition(filtered).toJSON()
    return any(f'"class":"org.apache.spark.sql.catalyst.expressions.{name}"' in condition for name in _OUTSIDE)


def _reason(df: DataFrame, text: str) -> str:
    """Why one text cannot filter ``df``: syntax, not_boolean or analysis."""
    try:
        field = df.select(F.expr(text)).schema.fields[0]
    except ParseException:
        return "syntax"
    except AnalysisException:
        return _forbidden(text) or "analysis"
    return "analysis" if isinstance(field.dataType, BooleanType) else "not_boolean"


def _analyse(df: DataFrame, texts: list[str]) -> dict[str, str | None]:
    """Analyse texts as row filters over ``df`` (as ``where`` uses them); bisect on failure.

    A filter must parse on its own, resolve against the schema, be boolean
    and be a row-level expression (no aggregate or generator).
    """
    if not texts:
        return {}
    try:
        filtered = df.where(grant_column(texts))
        if not _reaches_outside(filtered):
            return {t: None for t in texts}
        reason = "subquery_or_call"
    except (AnalysisException, ParseException):
        reason = None
    if len(texts) == 1:
        return {texts[0]: reason or _reason(df, texts[0])}
    mid = len(texts) // 2
    return {**_analyse(df, texts[:mid]), **_analyse(df, texts[mid:])}


def check_filters(df: DataFrame, texts: Iterable[str]) -> dict[str, str | None]:
    """{text: None if usable else reason} for filters over ``df``'s schema."""
    return _analyse(df.limit(0), sorted(set(texts)))


def unusable_filters(df: DataFrame, texts: Iterable[str]) -> dict[str, str]:
    """Filters that grant nothing over ``df``, with the reason."""
    return {t: r for t, r in check_filters(df, texts).items() if r}


def referenced_columns(df: DataFrame, texts: Iterable[str]) -> list[str]:
    """Columns of ``df`` that the usable ones of these filters read, as Spark resolves them.

    Used to leave wide columns out before a de-duplicating shuffle.
    """
    good = [t for t, reason in check_filters(df, texts).items() if reason is None]
    if not good:
        return []
    read = _condition(df.where(grant_column(good))).references()
    own = df._jdf.queryExecution().analyzed().output()
    return [c for k, c in enumerate(df.columns) if read.contains(own.apply(k))]


def grant_column(texts: Sequence[str]) -> Column:
    """True when any filter holds, else false or NULL (both deny).

    Each text is parsed on its own, never spliced into a bigger string:
    ``k = 2) OR (1=1`` is a syntax error alone but would parse, and grant
    every row, once wrapped and joined. The texts (one per installed
    policy) are ORed as a balanced tree, so depth grows with the logarithm
    of their number; a policy's own clauses stay inside its one expression.
    The result is left as written so that, used in ``where``, Catalyst can
    translate it into Parquet source filters and skip row groups; where a
    grant is negated use ``granted`` instead.
    """
    cols = [F.expr(t) for t in texts]
    if not cols:
        return F.lit(False)
    while len(cols) > 1:
        paired = [cols[i] | cols[i + 1] for i in range(0, len(cols) - 1, 2)]
        cols = paired + ([cols[-1]] if len(cols) % 2 else [])
    return cols[0]


def granted(texts: Sequence[str]) -> Column:
    """Like ``grant_column`` but never NULL: NULL becomes false (safe to negate)."""
    return F.coalesce(grant_column(texts), F.lit(False))


def usable(df: DataFrame, grants: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    """Drop unusable filter texts from a {grantee: texts} map."""
    verdict = check_filters(df, [t for ts in grants.values() for t in ts])
    return {g: [t for t in ts if verdict.get(t) is None] for g, ts in grants.items()}


def filter_for_user(df: DataFrame, catalog: DataFrame, table: Sequence[str], user: str) -> Column:
    """The boolean column a user's policies on ``table`` grant over ``df``."""
    g = as_grantee(user)
    grants = grants_by_grantee(table_policies(catalog, table).where(F.col("usuario") == g))
    return grant_column(usable(df, grants).get(g, []))


def secure_read(
    df: DataFrame,
    catalog: DataFrame,
    table: Sequence[str],
    user: str,
    open_if_unprotected: bool = False,
) -> DataFrame:
    """Rows of ``df`` (the data of ``table``) that ``user`` may see.

    With ``open_if_unprotected``, a table that carries no policy at all is
    open to everyone; otherwise a user without a policy sees no rows.
    """
    if open_if_unprotected and table_policies(catalog, table).limit(1).count() == 0:
        return df
    return df.where(filter_for_user(df, catalog, table, user))


def register_secure_view(
    name: str, df: DataFrame, catalog: DataFrame, table: Sequence[str], user: str, open_if_unprotected: bool = False
) -> DataFrame:
    """Register the user's view of a protected table as a temporary view for SQL users.

    ``spark.sql("SELECT ... FROM <name>")`` then reads only the permitted
    rows; the filter is part of the view's plan, so it is pushed down like
    any other predicate.
    """
    view = secure_read(df, catalog, table, user, open_if_unprotected=open_if_unprotected)
    view.createOrReplaceTempView(name)
    return view


def secure_read_texts(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Rows of ``df`` for which at least one usable filter text is true."""
    verdict = check_filters(df, texts)
    return df.where(grant_column([t for t in sorted(set(texts)) if verdict.get(t) is None]))


def visible_to(
    df: DataFrame,
    grants: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    grantee_col: str = "usuario",
) -> DataFrame:
    """(grantee, *columns) for every (grantee, visible row), in one pass.

    Each row is tested against every grantee's filter in one projection and
    fanned out with ``explode``; there is no join and no shuffle.
    """
    ok = usable(df, grants)
    tags = F.array(*[F.when(grant_column(ok[g]), F.lit(g)) for g in sorted(ok)]).cast("array<string>")
    return df.select(F.explode(F.array_compact(tags)).alias(grantee_col), *columns)


def visible_counts(df: DataFrame, grants: Mapping[str, Sequence[str]]) -> DataFrame:
    """(usuario, visible_rows, total_rows) from one scan of ``df``, whatever the number of grantees.

    Only counts leave the tasks that test the rows; grantees who see nothing have 0.
    """
    from rowguard.operators.matching import row_counts

    if not grants:
        return df.sparkSession.createDataFrame([], "usuario string, visible_rows bigint, total_rows bigint")
    names = sorted(grants)
    everyone = df.sparkSession.range(1).select(F.posexplode(F.lit(names)).alias("number", "usuario"))
    counts = row_counts(df, [grants[g] for g in names])
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return everyone.join(counts, "number", "left").select("usuario", zero("visible_rows"), zero("total_rows"))


def visible_to_nobody(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Rows no usable filter grants; every row when there are none."""
    verdict = check_filters(df, texts)
    good = [t for t in sorted(set(texts)) if verdict.get(t) is None]
    return df.where(~granted(good))
