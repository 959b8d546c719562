"""What each filter of a chain removes, in every order of the filters.

One pass over the documents finds which filters each would fail.  Spark
counts documents per part and set of failures, so a part of any size leaves
at most 32 rows for five filters.  From these counts a decision diagram is
built: level by level a filter passes or fails, and each node carries the
count of the documents below it.  Swapping two neighbouring levels gives the
diagram of another order, and 119 swaps visit all 120.  Along the path on
which every filter passes, each node tells what a step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.expressions import UPPER, let, words
from fundbook.sources.storage import materialize

FILTERS = "ABCDE"
MIN_WORDS = 200
STEPS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

#: A node: its counts, the node below if the filter passes, and that if it
#: fails.  Leaves have no nodes below.  Equal nodes are one object.
Node = tuple


@lru_cache(maxsize=1 << 16)
def _node(passed: Node, failed: Node) -> Node:
    return tuple(p + f for p, f in zip(passed[0], failed[0])), passed, failed


@lru_cache(maxsize=1 << 16)
def swapped(node: Node, level: int) -> Node:
    """The diagram with the filters of ``level`` and the next one exchanged."""
    _, passed, failed = node
    if level:
        return _node(swapped(passed, level - 1), swapped(failed, level - 1))
    return _node(_node(passed[1], failed[1]), _node(passed[2], failed[2]))


def diagram(counts: dict[int, tuple[int, ...]], n: int, zero: tuple[int, ...], mask: int = 0, level: int = 0) -> Node:
    """The diagram of counts by failure mask, filter 0 (bit 0) on top."""
    if level == n:
        return counts.get(mask, zero), None, None
    return _node(diagram(counts, n, zero, mask, level + 1), diagram(counts, n, zero, mask | 1 << level, level + 1))


def neighbour_swaps(n: int) -> list[int]:
    """Levels to swap with the next one so that all orders of n come up once."""
    if n < 2:
        return []
    out, left = [], True
    inner = neighbour_swaps(n - 1)
    for swap in [*inner, None]:
        out += range(n - 2, -1, -1) if left else range(n - 1)
        if swap is not None:
            out.append(swap + left)
        left = not left
    return out


def every_order(counts: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """(order, step, *STEPS) for each step of each order.  ``counts`` has
    documents, good ones and toxic ones by failure mask."""
    n, order = len(filters), list(filters)
    node, paths = diagram(counts, n, (0, 0, 0)), {}
    for swap in [None, *neighbour_swaps(n)]:
        if swap is not None:
            node = swapped(node, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        at, path = node, []
        for _ in order:
            path.append((at[1][0][0], *at[2][0]))
            at = at[1]
        paths["".join(order)] = path
    # As the first step a filter removes all that fail it, as the last one those that fail no other.
    fails = {order[0]: path[0][1] for order, path in paths.items()}
    alone = {order[-1]: path[-1][1] for order, path in paths.items()}
    share = dict.fromkeys(filters, 0)
    for order, path in paths.items():
        for name, (_, removed, _, _) in zip(order, path):
            share[name] += removed
    return [
        (order, step, kept, removed, fails[name] - removed, alone[name], good, toxic, share[name])
        for order, path in paths.items()
        for step, (name, (kept, removed, good, toxic)) in enumerate(zip(order, path), 1)
    ]


def audit(rows: DataFrame, part: str, filters: Sequence[str], good: str, toxic: str) -> DataFrame:
    """Every order of the filters, step by step, for each value of ``part``.

    ``filters`` names boolean columns, true where a row fails, each by one
    letter; ``good`` and ``toxic`` are boolean too.  Null counts as false, a
    null part as the empty string.  Repeated rows count each.  An empty
    table gives no rows.
    """
    letters = "".join(filters)
    yes = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("long")
    mask = sum((yes(c) * (1 << i) for i, c in enumerate(filters)), F.lit(0))
    masks = (
        rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(yes(good)).alias("good"), F.sum(yes(toxic)).alias("toxic"))
    )

    def steps(found: pd.DataFrame) -> pd.DataFrame:
        counts = {m: (n, g, t) for m, n, g, t in zip(*(found[c].tolist() for c in ("mask", "n", "good", "toxic")))}
        table = pd.DataFrame(every_order(counts, letters), columns=["filter_order", "step", *STEPS])
        table.insert(0, "part", found["part"].iloc[0])
        return table

    return masks.groupBy("part").applyInPandas(steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEPS))


def text_failures(docs: DataFrame) -> DataFrame:
    """Which filters each row of (doc_id, source, text) fails, as columns A to E.

    A: under 200 words.  B: fewer than half of the words are distinct.  C:
    over 2 % capital letters A-Z.  D: a character of ``#$%&*|``.  E: the same
    text as a row with a smaller doc_id.  A null text is empty; a row
    without a doc_id comes after all others.
    """
    text = F.coalesce("text", F.lit(""))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    marks = materialize(
        docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), counts.alias("n"),
                    (100 * capitals > 2 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"))
        .select("doc_id", "source", "digest", (F.col("n.words") < MIN_WORDS).alias("A"),
                (100 * F.col("n.distinct") < 50 * F.col("n.words")).alias("B"), "C", "D"),
        "filter_marks",
    )
    # Joined on text and id, copies of one text spread over all tasks.
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "same")
    met = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return marks.join(first, met, "left").withColumn("E", F.col("same").isNull()).drop("digest", "same", "first")


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders of the five text filters for each source, with the labelled
    good and toxic documents that each step removes."""
    docs = text_failures(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit(docs.join(labels, "doc_id", "left"), "source", list(FILTERS), "good", "toxic")
