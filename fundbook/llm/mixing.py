"""Mixing sources to target weights.

Sources share the corpus's words by weight, none above a given number of
repeats.  The mix is dealt in blocks of equal word counts: each source's
documents are cut into small shards, and Sainte-Lague apportionment gives
every shard an integer number of blocks by highest quotients.  A shard lays
its documents in seeded order, as a ring, and takes its blocks from the
start: whole passes first, then part of one.  The document at which that part
ends is taken whole or not at all.  What it has too much or too little goes on
to the source's next such document, so a source misses its target by one
document at most; only one that alone would move it too far is cut.

Shards hold a bounded number of documents, so a source with a third of all
rows is spread over as many tasks as its size asks for.  The driver sees
one-row sums only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundbook.llm.expressions import word_count
from fundbook.operators.relational import number_rows, running_sum_within
from fundbook.sources.storage import materialize

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_DOCS = 64
#: How far whole documents at the shards' ends may move a source from its target, as a share of it.
END_DEVIATION = 0.01
#: Steps in which the share of a document that is due is counted.
SHARE_STEPS = 1 << 20


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to (source, source_size) rows.

    Weights repeat over the sources in code point order, null last.  Targets
    add up to all sizes; one that would pass ``MAX_REPEATS`` times its
    source's size stops there, and its excess goes to the others by weight,
    until none is above.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.select(
        "*", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * MAX_REPEATS).cast("double").alias("cap"),
    )
    total, level = weighed.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    total, level = total or 0, level or 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        used, open_weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = (total - used) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighed.withColumn("target", F.least("cap", F.col("weight") * level)).drop("cap", "weight")


def apportion(cells: DataFrame, share: str, seats: int, order: Sequence[str]) -> DataFrame:
    """Add ``seats``: Sainte-Lague apportionment by the column ``share``.

    The highest quotients share / (n + 1/2) win a seat each.  Instead of
    dealing seats one by one, sums over all rows narrow down the quotient
    above which every seat is given; what remains goes to the next highest
    quotients, ties by ``order``.
    """
    given = lambda divisor: F.floor(F.col(share) / divisor + 0.5).cast("long")
    total = cells.agg(F.sum(share)).first()[0] or 0.0
    if not seats or not total:
        return cells.withColumn("seats", F.lit(0).cast("long"))
    low, high = total / seats / 2, total / seats * 2  # more seats than asked for, fewer
    while cells.agg(F.sum(given(high))).first()[0] > seats:
        high *= 2
    for _ in range(6):
        tried = [low + (high - low) * i / 17 for i in range(1, 17)]
        sums = cells.agg(*[F.sum(given(d)) for d in tried]).first()
        high = next((d for d, n in zip(tried, sums) if n <= seats), high)
        low = max([low, *(d for d, n in zip(tried, sums) if n > seats)])
        if seats in sums:
            break
    dealt = cells.withColumn("seats", given(high))
    rest = seats - dealt.agg(F.sum("seats")).first()[0]
    if rest <= 0:
        return dealt
    by_quotient = [(F.col(share) / (F.col("seats") + 0.5)).desc(), *[F.col(c) for c in order]]
    lucky = dealt.orderBy(*by_quotient).limit(rest).select(*order, F.lit(1).alias("_more"))
    return dealt.join(lucky, list(order), "left").withColumn(
        "seats", F.col("seats") + F.coalesce("_more", F.lit(0))
    ).drop("_more")


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (words of the row's
    source) and ``taken`` (words that the mix takes of the row, repeats
    counted) to each row of (doc_id, source, text).

    A null text has no words and none are taken.  A null source is a source
    of its own.  Equal rows share what is taken of them evenly.  Documents
    are taken whole, except where that could move a source away from its
    target by more than ``END_DEVIATION`` allows.  The result
    depends on the rows and the seed, not on their order or partitions.
    Columns named like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    rows = docs.drop(*added).withColumn("_key", F.xxhash64("doc_id", "source", "text", F.lit(seed)))
    sized = materialize(
        rows.select("doc_id", "source", "_key", word_count(F.col("text")).alias("size")), "mix_sizes"
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = materialize(source_targets(sources, weights), "mix_sources")
    placed = (
        sized.groupBy("doc_id", "source", "_key", "size")
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("shard", F.pmod(F.xxhash64("_key"), F.ceil(F.col("n_docs") / SHARD_DOCS)))
    )
    cells = placed.groupBy("place", "shard").agg(
        F.sum(F.col("size") * F.col("copies")).alias("shard_size"),
        F.first("target").alias("target"),
        F.first("source_size").alias("source_size"),
    )
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size"))
    cells = materialize(
        cells.select("place", "shard", "shard_size", F.coalesce(share, F.lit(0.0)).alias("share")), "mix_shards"
    )
    total = cells.agg(F.sum("share")).first()[0] or 0.0
    quotas = apportion(cells, "share", round(total / BLOCK_WORDS), ["place", "shard"])
    words = F.least(F.col("seats") * BLOCK_WORDS, F.col("shard_size") * MAX_REPEATS)
    quotas = quotas.select("place", "shard", "shard_size", words.alias("quota"))
    ring = Window.partitionBy("place", "shard").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("size") * F.col("copies")).over(ring), F.lit(0))
    whole = F.expr("quota div shard_size")
    every = F.col("size") * F.col("copies")
    due = F.least(F.greatest(F.col("quota") % F.col("shard_size") - F.col("before"), F.lit(0)), every)
    dealt = materialize(
        placed.withColumn("before", before)
        .join(quotas, ["place", "shard"])
        .select(
            "place", F.col("doc_id").alias("_doc"), F.col("_key").alias("_match"), "size", "source_size", "target", "copies",
            F.when(F.col("size") > 0, whole * F.col("size")).otherwise(0).alias("passes"),
            F.when(F.col("size") > 0, due).otherwise(0).alias("due"), every.alias("every"),
        ),
        "mix_dealt",
    )
    dealt = dealt.join(_whole_ends(dealt), ["_match", "_doc"], "left")
    part = F.when(F.col("taken_whole").isNull(), F.col("due")).when(F.col("taken_whole"), F.col("every")).otherwise(0)
    dealt = dealt.select(
        "_doc", "_match", "size", "source_size", "target",
        (F.col("passes") + F.round(part / F.col("copies")).cast("long")).cast("long").alias("taken"),
    )
    return rows.join(dealt, (F.col("_key") == F.col("_match")) & F.col("doc_id").eqNullSafe(F.col("_doc"))).drop(
        "_key", "_match", "_doc"
    )


def _whole_ends(dealt: DataFrame) -> DataFrame:
    """For documents of which a part is due: whether to take them whole.

    They line up by size.  Along the line the shares due add up, and each
    time the sum passes a whole number, that document is taken.  So after any
    of them as many are taken as due, to within one, and their words differ
    by one document at most.
    """
    share = F.floor(F.col("due") * SHARE_STEPS / F.col("every")).cast("long")
    ends = dealt.where(
        F.col("due").between(1, F.col("every") - 1) & (F.col("every") <= END_DEVIATION * F.col("target")) & F.col("_doc").isNotNull()
    ).select("place", "_match", "_doc", "every", share.alias("share"))
    summed = running_sum_within(ends, ["place"], ["every", "_match"], {"along": F.col("share")})
    passed = lambda c: F.floor((c + SHARE_STEPS // 2) / SHARE_STEPS)
    return summed.select("_match", "_doc", (passed(F.col("along")) > passed(F.col("along") - F.col("share"))).alias("taken_whole"))


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its n-th word, white space kept."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row per whole copy of a document, and one with the
    first words of a document that is taken in part.  Rows of which nothing
    is taken go."""
    size, taken = F.col("size"), F.col("taken")
    whole = F.when(size > 0, F.expr("taken div size")).otherwise(0)
    part = F.when(size > 0, taken % size).otherwise(0)
    pieces = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>"))
    )
    return (
        mixed.withColumn("_words", F.explode(pieces))
        .withColumn("text", F.when(F.col("_words") == 0, F.col("text")).otherwise(first_words(F.col("text"), F.col("_words"))))
        .drop("_words")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
