"""Shared building blocks: keyed lookup, total rows, positions, latest per
key, and ledger appends."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundbook.operators import orders, relational
from tests import example


def test_lookup_by_key_names_ignore_case(spark):
    roster = example.frame(spark, "scout_shifts")
    keys = spark.createDataFrame([("ANA",), ("Zed",), (None,)], "scout_name string")
    out = relational.lookup_by_key(roster, keys, ["scout_name"], names=["scout_name"])
    assert sorted(r.row_id for r in out.collect()) == [1, 3]
    exact = relational.lookup_by_key(roster, keys, ["scout_name"])
    assert exact.count() == 0


def test_total_row_even_when_empty(spark):
    df = spark.createDataFrame([("a", 2), ("b", 3)], "name string, units bigint")
    out = relational.with_total_row(df, ["units"], {"name": "== TOTAL =="}).collect()
    assert [(r.name, r.units, r.row_kind) for r in out if r.row_kind == "total"] == [("== TOTAL ==", 5, "total")]
    empty = relational.with_total_row(df.limit(0), ["units"], {"name": "== TOTAL =="}).collect()
    assert [(r.name, r.units) for r in empty] == [("== TOTAL ==", 0)]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = relational.number_rows(df, [F.col("k").desc()]).collect()
    pairs = sorted((r.position, r.k) for r in out)
    assert [p for p, _ in pairs] == list(range(1, 5001))
    assert [k for _, k in pairs] == list(range(4999, -1, -1))


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (2, 2, "c"), (1, 2, "d")], "k int, seq int, v string")
    out = {r.k: r.v for r in relational.latest_per_key(df, ["k"], "seq").collect()}
    assert out == {1: "b", 2: "c"}
    first = {r.k: r.v for r in relational.first_per_key(df, ["k"], "seq").collect()}
    assert first == {1: "a", 2: "c"}


def test_lines_with_orders_keeps_orphans(spark):
    out = orders.lines_with_orders(example.frame(spark, "order_items"), example.frame(spark, "shop_orders"))
    rows = {r.id: (r.has_order, r.scout_name) for r in out.collect()}
    assert rows[10] == (False, None)
    assert rows[1] == (True, "Ana")
    assert out.count() == 10


def test_rank_within_hot_group_and_null_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", 5), ("cold", 1), (None, 7), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = relational.rank_within(df, ["k"], [F.col("v").desc()], "r").collect()
    got = {(r.k, r.v): r.r for r in out}
    assert got[("hot", 2999)] == 1 and got[("hot", 0)] == 3000
    assert (got[("cold", 5)], got[("cold", 1)]) == (1, 2)
    assert (got[(None, 7)], got[(None, 2)]) == (1, 2)
    assert len(out) == len(rows)


def test_running_sum_within_spans_partitions(spark):
    rows = [("hot", i, 1) for i in range(4000)] + [("cold", 2, 5), ("cold", 1, 7), (None, 1, 3), (None, 2, 4)]
    df = spark.createDataFrame(rows, "k string, s int, v int")
    out = relational.running_sum_within(df, ["k"], ["s"], {"run": F.col("v")}).collect()
    got = {(r.k, r.s): r.run for r in out}
    assert got[("hot", 0)] == 1 and got[("hot", 3999)] == 4000 and got[("hot", 1999)] == 2000
    assert (got[("cold", 1)], got[("cold", 2)]) == (7, 12)
    assert (got[(None, 1)], got[(None, 2)]) == (3, 7)
    assert len(out) == len(rows)


def test_running_sum_within_joins_nothing(spark, capsys):
    """A group's earlier totals reach its rows without moving the rows once more."""
    df = spark.createDataFrame([("a", 2, 5), ("a", 1, 7), (None, 1, 3)], "k string, s int, v int")
    summed = relational.running_sum_within(df, ["k"], ["s"], {"run": F.col("v")})
    capsys.readouterr()
    summed.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted((r.k or "", r.s, r.v, r.run) for r in summed.collect()) == [("", 1, 3, 3), ("a", 1, 7, 7), ("a", 2, 5, 12)]
