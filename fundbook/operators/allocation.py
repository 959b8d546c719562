"""Stock handed out in order: what each sale's goods cost, and which orders
the stock can fill.

Units of a product form a line, numbered from 0.  Purchases lay down
consecutive stretches of it and sales take consecutive stretches, so who
gets what follows from positions alone: running sums, spread over all tasks
by :func:`running_sum_within`, however many sales one product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.functions.collation import name_key, shown_spelling
from fundbook.functions.dates import utc_to_local
from fundbook.functions.money import money_or_zero, sum_units, zero_if_null
from fundbook.operators.relational import running_sum_within
from fundbook.operators.sellers import active_orders
from fundbook.sources.schemas import MONEY_SUM
from fundbook.sources.storage import materialize


def stock_names(purchases: DataFrame, spellings: DataFrame) -> DataFrame:
    """(spelling, stock_name) for each distinct ``spelling`` that names a
    purchased product, ignoring case and accents."""
    bought = purchases.groupBy("product_name").agg(F.lit(1)).groupBy(name_key("product_name").alias("_k")).agg(
        shown_spelling("product_name").alias("stock_name")
    )
    mine = spellings.distinct()
    return mine.join(bought, name_key(mine["spelling"]) == bought["_k"]).select("spelling", "stock_name")


def _catalog_matches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(line_name, spelling, n_rows): the stock names behind each distinct
    name on order lines, with the number of catalog rows that say so."""
    named = lines.select(F.col("product_name").alias("line_name")).distinct()
    catalog = products.select("name", F.col("internal_name").alias("spelling"))
    matched = named.join(catalog, name_key(named["line_name"]) == name_key(catalog["name"]))
    return matched.groupBy("line_name", "spelling").agg(F.count(F.lit(1)).alias("n_rows"))


def _supply(purchases: DataFrame) -> DataFrame:
    """Purchases that supply units, each with the product's units up to and
    including it (``last``), oldest first."""
    named = purchases.filter("qty_purchased > 0 AND product_name IS NOT NULL").select(
        F.col("product_name").alias("_text"), "purchase_date", "row_id", F.col("qty_purchased").cast("long").alias("units"),
        money_or_zero("unit_purchase_price").alias("price"),
    )
    names = stock_names(purchases, named.select(F.col("_text").alias("spelling")))
    keyed = named.join(names, named["_text"] == names["spelling"]).select("stock_name", "purchase_date", "row_id", "units", "price")
    return running_sum_within(keyed, ["stock_name"], ["purchase_date", "row_id"], {"last": F.col("units")})


def _sales(
    purchases: DataFrame, shift_sales: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Every sale of a purchased product with units above 0, booth and online."""
    booth = shift_sales.filter("qty_sold > 0").select(
        F.lit("booth").alias("source"), F.col("row_id").alias("sale_id"), F.col("shift_date").alias("day"),
        F.col("qty_sold").cast("long").alias("units"), F.col("product_name").alias("_text"),
    )
    booth_names = stock_names(purchases, booth.select(F.col("_text").alias("spelling")))
    heads = active_orders(orders).select(F.col("id").alias("_oid"), utc_to_local("order_date").cast("date").alias("day"))
    matches = _catalog_matches(items, products)
    stock = stock_names(purchases, matches.select("spelling"))
    per_name = matches.join(stock, "spelling").groupBy("line_name", "stock_name").agg(F.sum("n_rows").alias("n_rows"))
    # Once stored its size is known, and lines are only moved to meet it if it is large.
    per_name = materialize(per_name, "sold_names")
    lines = items.filter("quantity > 0").join(heads, F.col("order_id") == F.col("_oid"))
    online = lines.join(per_name, F.col("product_name") == F.col("line_name")).select(
        F.lit("online").alias("source"), F.col("id").alias("sale_id"), "day",
        (F.col("quantity") * F.col("n_rows")).cast("long").alias("units"), "stock_name",
    )
    return booth.join(booth_names, booth["_text"] == booth_names["spelling"]).select(online.columns).unionByName(online)


def sale_batch_costs(
    purchases: DataFrame, shift_sales: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """What the goods of each sale cost when the oldest stock goes first.

    One row per sale of a purchased product: its units, their cost at the
    prices paid for them, and the units for which no stock was left.  Sales
    are served by day (undated ones first), booth before online, then by
    id; stock bought after a sale still counts for it.

    The cost of a product's first x units is a line that bends where a
    purchase begins or ends.  Each purchase adds its price to the slope at
    its first unit and takes it back after its last; running sums of those
    changes give the cost up to the end of every sale.  A sale begins where
    the one before it ends, so its own cost is the difference of the two.
    """
    sales = _sales(purchases, shift_sales, items, orders, products)
    placed = running_sum_within(sales, ["stock_name"], ["day", "source", "sale_id"], {"last": F.col("units"), "nth": F.lit(1)})
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    ends = placed.select(
        "stock_name", (F.col("source") == "online").alias("online"), "sale_id", "units", "nth", F.col("last").alias("at")
    )
    bends = _supply(purchases).select(
        "stock_name", "price",
        F.inline(F.array(
            F.struct((F.col("last") - F.col("units")).alias("at"), F.lit(1).alias("slope")),
            F.struct(F.col("last").alias("at"), F.lit(-1).alias("slope")),
        )),
    ).withColumn("price", (F.col("price") * F.col("slope")).cast("decimal(12,2)"))
    # Which of several changes at one position comes first makes no difference there.
    line = running_sum_within(
        ends.unionByName(bends, allowMissingColumns=True), ["stock_name"], ["at"],
        {
            "_open": F.coalesce("slope", F.lit(0)).cast("long"),
            "_open_at": F.coalesce(F.col("slope") * F.col("at"), F.lit(0)).cast("long"),
            "_price": money_or_zero("price").cast(MONEY_SUM),
            "_price_at": money_or_zero(F.col("price") * wide("at")).cast("decimal(38,2)"),
        },
    ).filter(F.col("nth").isNotNull())
    cost = wide("at") * F.col("_price").cast("decimal(18,2)") - F.col("_price_at")
    supplied = F.col("at") * F.col("_open") - F.col("_open_at")
    # A sale's end counts for the sale itself (side 1) and against the next (side -1).
    sides = line.withColumns({"cost": cost, "got": supplied, "side": F.explode(F.array(F.lit(1), F.lit(-1)))})
    of_sale = lambda c: F.max(F.when(F.col("side") == 1, F.col(c))).alias(c)
    return (
        sides.groupBy("stock_name", F.when(F.col("side") == 1, F.col("nth")).otherwise(F.col("nth") + 1).alias("nth"))
        .agg(
            of_sale("online"), of_sale("sale_id"), of_sale("units"),
            F.sum(F.col("side") * F.col("cost")).cast(MONEY_SUM).alias("cost"), F.sum(F.col("side") * F.col("got")).alias("_got"),
        )
        .filter(F.col("units").isNotNull())  # no sale follows the last one
        .select(
            F.when(F.col("online"), F.lit("online")).otherwise(F.lit("booth")).alias("source"), "sale_id",
            F.col("stock_name").alias("product_name"), "units", "cost", (F.col("units") - F.col("_got")).alias("uncosted_units"),
        )
    )


def order_fulfilment_plan(
    purchases: DataFrame, shift_sales: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Which active orders the stock can fill, oldest order first.

    One row per active order with a line: the units it needs, how many of
    them it does not get, and whether it is ready to pack.  The stock of an
    item is what was bought less what the booths sold.  An order takes what
    is left of each item even if that does not complete it, so later orders
    never change an earlier one's row.  Orders without a date come last.
    Names that the catalog lacks, and items never bought, have no stock.
    """
    heads = active_orders(orders).select(F.col("id").alias("_oid"), "order_date")
    lines = items.select("order_id", "product_name", F.greatest(zero_if_null("quantity"), F.lit(0)).cast("long").alias("quantity"))
    matches = _catalog_matches(items, products)
    stock = stock_names(purchases, matches.select("spelling"))
    per_name = matches.join(stock, "spelling", "left").groupBy("line_name", "stock_name").agg(F.sum("n_rows").alias("n_rows"))
    wanted = (
        lines.join(heads, lines["order_id"] == heads["_oid"])
        .join(per_name, lines["product_name"] == per_name["line_name"], "left")
        .groupBy(F.col("_oid").alias("id"), "order_date", "stock_name")
        .agg(F.sum(F.col("quantity") * F.coalesce("n_rows", F.lit(1))).alias("units"))
    )

    booth = shift_sales.groupBy(F.col("product_name").alias("spelling")).agg((-sum_units("qty_sold")).alias("_q"))
    bought = purchases.groupBy(F.col("product_name").alias("spelling")).agg(sum_units("qty_purchased").alias("_q"))
    moves = bought.unionByName(booth)
    left = moves.join(stock_names(purchases, moves.select("spelling")), "spelling").groupBy(F.col("stock_name").alias("_item")).agg(
        F.greatest(F.sum("_q"), F.lit(0)).alias("stock")
    )

    undated = wanted.withColumn("_undated", F.col("order_date").isNull())
    queued = running_sum_within(undated, ["stock_name"], ["_undated", "order_date", "id"], {"last": F.col("units")})
    before = F.col("last") - F.col("units")
    got = F.greatest(F.least("units", F.coalesce("stock", F.lit(0)) - before), F.lit(0))
    return (
        queued.join(left, queued["stock_name"] == left["_item"], "left")
        .groupBy("id")
        .agg(F.sum("units").alias("needed"), F.sum(F.col("units") - got).alias("short"))
        .withColumn("ready", F.col("short") == 0)
    )
