"""Scalar column functions for names, grantees and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.schemas import USER_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when a key cell is filled: not NULL and not the empty string.

    A cell of spaces counts as filled; nothing is trimmed.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def grantee(c: Column | str) -> Column:
    """Installed grantee form: add ``user:`` unless the text already starts with it.

    Case-sensitive and untrimmed, so ``User:a`` becomes ``user:User:a`` and
    ``group:g`` becomes ``user:group:g``.
    """
    c = _col(c)
    return F.when(c.startswith(USER_PREFIX), c).otherwise(F.concat(F.lit(USER_PREFIX), c))


def sanitize_identifier(c: Column | str) -> Column:
    """Replace every character outside ASCII letters, digits and ``_`` by one ``_``.

    One underscore per code point; runs are not collapsed and case is kept.
    """
    return F.regexp_replace(_col(c), r"[^a-zA-Z0-9_]", "_")


def fingerprint(proyecto, dataset, usuario, text) -> Column:
    """Lower-case hex SHA-256 of ``proyecto|dataset|usuario|text`` in UTF-8.

    The table is deliberately not part of the text, so one grantee with one
    filter on two tables of a dataset shares a fingerprint.
    """
    sep = F.lit("|")
    return F.sha2(
        F.concat(_col(proyecto), sep, _col(dataset), sep, _col(usuario), sep, _col(text)), 256
    )


def _quote_item(x: Column) -> Column:
    """Render one string the way Python's ``repr`` renders a printable str."""
    doubled = F.regexp_replace(x, r"\\", r"\\\\")
    use_double = doubled.contains("'") & ~doubled.contains('"')
    single = F.concat(F.lit("'"), F.regexp_replace(doubled, "'", r"\\'"), F.lit("'"))
    return F.when(use_double, F.concat(F.lit('"'), doubled, F.lit('"'))).otherwise(single)


def python_list_text(items: Column | str) -> Column:
    """Text of a Python list of strings, such as ``['a = 1', "b = 'x'"]``.

    Backslashes are doubled; an item holding a single quote and no double
    quote is wrapped in double quotes, any other item in single quotes with
    inner single quotes escaped. An empty array gives ``[]``.
    """
    items = _col(items)
    return F.concat(F.lit("["), F.array_join(F.transform(items, _quote_item), ", "), F.lit("]"))
