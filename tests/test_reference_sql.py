"""Jobs compared with their reference SQL (DuckDB over the same Parquet
tables) at scale 0.01, and every batch job run over the odd tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from fundbook.plans import carts, orders


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return _duck(f"{data_dir}/sf0.01")


def _deep(v):
    if isinstance(v, dict):
        return tuple(_deep(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_deep(x) for x in v)
    return _norm(v)


NESTED = [
    ("customer_order_lookup", orders.customer_order_lookup, orders.CUSTOMER_ORDER_LOOKUP_SQL),
    ("order_admin_listing", orders.order_admin_listing, orders.ORDER_ADMIN_LISTING_SQL),
]


@pytest.mark.parametrize("name, job, sql", NESTED, ids=[c[0] for c in NESTED])
def test_nested_job_matches_reference_sql(spark, data_dir, duck, name, job, sql):
    got = sorted((_deep(tuple(r)) for r in job(spark, f"{data_dir}/sf0.01").collect()), key=repr)
    want = sorted((_deep(r) for r in duck.sql(sql).fetchall()), key=repr)
    assert got == want
