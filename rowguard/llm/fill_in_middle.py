"""Documents rearranged so that a model learns to fill in a missing middle.

A text is a row of units: runs of the letters A-Z and a-z, and single other
characters. It is cut between units into prefix, middle and suffix, and written
with the middle last. One full match of ``(unit)*`` by the regex library keeps
every repetition of its group, so the ends of those repetitions are the number
of units and the places of both cuts at once.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.exchange import bound_batches
from rowguard.llm.hashing import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_UNITS = regex.compile("([A-Za-z]+|[^A-Za-z])*")
_MARK = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
OUTPUT = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def unit_ends(text: str, at_once: int = 1 << 20) -> list[int]:
    """The position after each unit of ``text``.

    A match keeps some 60 bytes a unit, so a text longer than ``at_once``
    characters is matched in parts. A part's last unit may go on in the next
    part, which therefore begins with it.
    """
    ends: list[int] = []
    start, stop = 0, at_once
    while True:
        found = _UNITS.fullmatch(text, start, stop).ends(1)
        if stop >= len(text):
            return ends + found if ends else found
        ends += found[:-1]
        start, stop = (ends[-1] if ends else 0), stop + at_once


def rearranged(text: str, key: str, plain: int = 10, suffix_first: int = 20) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, characters of the middle, output) of one text.

    The SHA-256 of ``key`` chooses the cuts and the form. ``plain`` texts of 100
    stay as they are, and so do those that are empty or contain a mark. Of the
    others, ``suffix_first`` of 100 have form ``spm``, the rest ``psm``.
    """
    first, second, stays, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    ends = unit_ends(text)
    n = len(ends)
    if not text or stays % 100 >= 100 - plain or _MARK.search(text):
        return n, "plain", None, None, text
    a, b = (ends[k - 1] if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _rearrange(batches: Iterator[pa.RecordBatch], seed: str, plain: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    for batch in batches:
        for part in slices(batch, 1):
            ids, texts = part.column(0), part.column(1)
            keys = (f"{seed}:{'' if i is None else i}" for i in ids.to_pylist())
            rows = [rearranged(t.as_py() or "", k, plain, suffix_first) for t, k in zip(texts, keys, strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every row's ``text`` with its middle moved to the end.

    Returns doc_id, n_units, form, prefix_chars, middle_chars and output. Form
    ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` begins with
    the suffix; ``plain`` is the text itself, without the two numbers. ``seed``
    and ``doc_id`` alone decide the form and where a text is cut, so runs agree,
    and rows with the same id draw the same numbers. A null text counts as
    empty, a null id as an empty one; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_rearrange, seed=seed, plain=plain, suffix_first=suffix_first), OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from.

    A text with marks is left plain, and marks cannot overlap, so an output
    holds its three marks only where they were put.
    """
    parts = F.split(output, _MARK.pattern, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
