"""Small rule sets built by the tests (made-up grantees on the shared demo tables)."""

from __future__ import annotations

import datetime as dt

from rowguard.schemas import RULES

RUN_1 = dt.datetime(2026, 8, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
RUN_2 = dt.datetime(2026, 8, 2, 2, 0, 0, tzinfo=dt.timezone.utc)

V1 = [
    ("demo", "tpch", "customer", "ana@example.com", "c_mktsegment", "= 'BUILDING'", "c_acctbal", "> 5000"),
    ("demo", "tpch", "customer", "ana@example.com", "c_nationkey", "IN (1, 2)", None, None),
    ("demo", "tpch", "customer", "user:bo@example.com", None, None, "c_mktsegment", "LIKE 'AUTO%'"),
    ("demo", "tpch", "orders", "ana@example.com", "o_orderstatus", "= 'F'", "o_totalprice", None),
    ("demo", "tpch", "orders", "cy@example.com", "o_totalprice", "BETWEEN 1000 AND 50000", None, None),
    ("demo", "tpch", "orders", "di@example.com", "o_orderstatus", None, None, "= 'O'"),
    ("demo", "tpch", "missing", "ana@example.com", "x", "= 1", None, None),
    ("demo", "tpch", "customer", None, "c_acctbal", "> 0", None, None),
    ("demo", "tpch", "supplier", "bo@example.com", "s_acctbal", "> 5000", None, None),
]
V2 = [
    ("demo", "tpch", "customer", "ana@example.com", "c_mktsegment", "= 'MACHINERY'", "c_acctbal", "> 5000"),
    ("demo", "tpch", "customer", "ana@example.com", "c_nationkey", "IN (1, 2)", None, None),
    ("demo", "tpch", "customer", "user:bo@example.com", None, None, "c_mktsegment", "LIKE 'AUTO%'"),
    ("demo", "tpch", "orders", "ana@example.com", "o_orderstatus", "= 'F'", None, None),
    ("demo", "tpch", "orders", "eli@example.com", "o_orderpriority", "= '1-URGENT'", "o_orderdate", ">= '2000-01-01'"),
]

TARGET_SCHEMA = "proyecto string, dataset string, tabla string, location string, column_names array<string>, table_type string"

DEMO_COLUMNS = {
    "customer": ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"],
    "orders": ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"],
    "supplier": ["s_suppkey", "s_name", "s_nationkey", "s_acctbal"],
}


def rules(spark, rows, start=1):
    return spark.createDataFrame([(i + start,) + tuple(r) for i, r in enumerate(rows)], RULES)


def targets(spark, tables=("customer", "orders", "supplier")):
    return spark.createDataFrame(
        [("demo", "tpch", t, t, DEMO_COLUMNS[t], "BASE TABLE") for t in tables], TARGET_SCHEMA
    )
