"""Products that buyers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.functions.collation import name_key, shown_spelling
from fundbook.operators.orders import split_order_lineage
from fundbook.operators.relational import attach_summary
from fundbook.operators.sellers import active_orders
from fundbook.sources.storage import materialize


def baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(basket, products): the different products of every active order that
    has a named line, sorted.

    Orders split from one another were placed as one and share a basket.
    Names equal ignoring case and accents are one product.
    """
    roots = split_order_lineage(orders).filter(F.col("root_id").isNotNull()).select(F.col("id").alias("_split"), "root_id")
    heads = active_orders(orders).select(F.col("id").alias("_oid"))
    # A root's own id stands for its family, so no other order can have that basket.
    placed = heads.join(roots, heads["_oid"] == roots["_split"], "left").select("_oid", F.coalesce("root_id", "_oid").alias("basket"))
    lines = items.filter(F.col("product_name").isNotNull()).select("order_id", "product_name")
    counted = lines.join(placed, lines["order_id"] == placed["_oid"]).select("basket", "product_name")
    counted = materialize(counted.distinct(), "basket_lines")
    spellings = counted.select("product_name").distinct()
    shown = spellings.groupBy(name_key("product_name").alias("_k")).agg(shown_spelling("product_name").alias("product"))
    names = spellings.join(shown, name_key(spellings["product_name"]) == shown["_k"]).select(
        F.col("product_name").alias("_text"), "product"
    )
    return (
        counted.join(names, counted["product_name"] == names["_text"])
        .groupBy("basket")
        .agg(F.array_sort(F.collect_set("product")).alias("products"))
    )


def products_bought_together(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per pair of products that share a basket: baskets with both, baskets
    with each, and the lift, which is above 1 for pairs that meet more often
    than chance would have them.

    A basket holds each product once, so its pairs are bounded by the
    catalog, and they are counted inside each task before the shuffle.
    """
    stored = materialize(baskets(items, orders), "baskets")
    products = F.col("products")
    later = lambda a, i: F.transform(
        F.slice(products, i + 2, F.size(products)), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )
    pairs = stored.select(F.inline(F.flatten(F.transform(products, later)))).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("together")
    )
    single = stored.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    joined = pairs.join(of("a"), "product_a").join(of("b"), "product_b")
    counted = attach_summary(joined, stored.agg(F.count(F.lit(1)).alias("_all")))
    lift = F.col("together").cast("double") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("product_a", "product_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))
