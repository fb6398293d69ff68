"""Scalar column functions: names, grantees, fingerprints and list text."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowguard.functions import fingerprint, grantee, present, python_list_text, sanitize_identifier


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_sanitize_one_underscore_per_code_point(spark):
    names = ["user:a.b@x", "LOGÍSTICA", "LOGÍSTICA", "a  b", "A_z-9", "ñ"]
    got = one(spark, sanitize_identifier("s"), [(n,) for n in names], "s string")
    assert got == [re.sub(r"[^a-zA-Z0-9_]", "_", n) for n in names]
    assert got[2] == "LOGI_STICA"


def test_grantee_prefix_rules(spark):
    data = ["a@x", "user:a@x", "User:a", "a ", "group:g", ""]
    got = one(spark, grantee("u"), [(u,) for u in data], "u string")
    assert got == ["user:a@x", "user:a@x", "user:User:a", "user:a ", "user:group:g", "user:"]


def test_present_treats_spaces_as_filled(spark):
    got = one(spark, present("u"), [(None,), ("",), (" ",), ("x",)], "u string")
    assert got == [False, False, True, True]


def test_fingerprint_matches_sha256_of_joined_text(spark):
    row = ("demo", "tpch", "user:ana@example.com", "(c_nationkey IN (1, 2))")
    got = one(spark, fingerprint("p", "d", "u", "c"), [row], "p string, d string, u string, c string")[0]
    assert got == hashlib.sha256("|".join(row).encode("utf-8")).hexdigest()


# Printable characters only: for those the quoting rules coincide with Python's repr.
printable = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x24F).filter(str.isprintable), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(printable, max_size=3))
def test_list_text_equals_python_repr(spark, items):
    got = one(spark, python_list_text(F.col("a")), [(items,)], "a array<string>")[0]
    assert got == repr(items)
