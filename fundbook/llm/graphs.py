"""Connected components of a link table, by alternating star steps.

Each step replaces links by links to the smallest neighbour, so chains of
any length fold into stars after few rounds.  Only minima and joins cross
the network; a node with many links is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.sources.storage import materialize


def _outer_stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and itself, to the smallest node
    among its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a")
    moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.where(F.col("m") < F.col("a")).select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _inner_stars(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and itself, to the smallest of
    them; ``links`` lead from larger to smaller nodes."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); the root is the
    component's smallest node and belongs to itself.  Links may repeat, run
    either way or join a node to itself; an empty table gives no rows."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(_inner_stars(down.where(F.col("a") != F.col("b")).distinct()), "links")
    while True:
        # Done when no node has two links, and none that others link to has one.
        several = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
        between = links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi")
        if several.unionByName(between).isEmpty():
            break
        links = materialize(_inner_stars(_outer_stars(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
