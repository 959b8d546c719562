"""Shards of near equal bytes, checked by hand-made rows."""

from __future__ import annotations

import random

import pyspark.sql.functions as F

from fundbook.llm.shards import KEY_BYTES, cuts, even_shards, text_bytes, write_shards

DOCS = "doc_id long, text string, shard string"


def sharded(spark, rows, **options):
    docs = spark.createDataFrame(rows, DOCS)
    return even_shards(docs, text_bytes(F.col("text")), F.col("text"), F.col("doc_id"), **options)


def test_sizes_near_equal_and_slots_gapless(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 400), "x") for i in range(3000)]
    rows += [(5000 + i, "copy" * 50, "x") for i in range(2000)] + [(9000, "again", None)] * 40 + [(None, None, None)]
    out = sharded(spark, rows, shards=7)
    got = out.toPandas()
    size = lambda text: len((text or "").encode()) + 8
    assert sorted((r.doc_id, size(r.text)) for r in got.fillna({"doc_id": -1}).itertuples()) == sorted((-1 if i is None else i, size(t)) for i, t, _ in rows)
    sums = got.assign(size=got.text.map(size)).groupby("shard")["size"].sum()
    even = sum(size(t) for _, t, _ in rows) / 7
    assert list(sums.index) == list(range(7)) and (abs(sums - even) <= 0.01 * even + 808).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    # A group beyond the tolerance is divided, smaller ones stay whole.
    spread = got[got.doc_id < 9000].groupby("text").shard.nunique()
    assert spread["copy" * 50] > 1 and (spread.drop("copy" * 50) == 1).mean() > 0.95


def test_same_places_for_other_partitions(spark):
    rows = [(i, f"{i % 50} " * (i % 50), None) for i in range(900)]
    places = lambda order: {(r.doc_id, r.shard, r.slot) for r in sharded(spark, order, shards=5).collect()}
    assert places(rows) == places(rows[::-1])


def test_few_rows_and_none(spark, scratch):
    got = sharded(spark, [(1, "a", None), (2, "b" * 90, None)], shards=4).collect()
    assert sorted(r.doc_id for r in got) == [1, 2] and all(0 <= r.shard < 4 for r in got)
    assert sharded(spark, [], shards=4).count() == 0
    docs = sharded(spark, [(i, "text", None) for i in range(40)], shards=4)
    write_shards(docs, f"{scratch}/shards")
    sizes = lambda table: {tuple(r) for r in table.groupBy("shard").count().collect()}
    assert sizes(spark.read.parquet(f"{scratch}/shards")) == sizes(docs)


def test_cuts_are_exact(spark):
    rng = random.Random(2)
    sizes = [rng.randint(0, 9) for _ in range(500)]
    keyed = spark.createDataFrame([(bytearray(i.to_bytes(KEY_BYTES, "big")), s) for i, s in enumerate(sizes)], "_key binary, _size long")
    for i, before in enumerate(cuts(keyed, 5, 0.0), 1):
        assert abs(sum(sizes[:before]) - sum(sizes) * i / 5) <= 4.5
