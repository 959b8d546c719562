"""Online sales per seller: payouts, product breakdown, leaderboard.

A seller is free text typed at checkout, so sellers are grouped by
:func:`~fundbook.functions.collation.name_key` (case and accents ignored)
and shown with their smallest spelling.  Order lines carry the product's
display name; the catalog maps it to the stock (internal) name that
purchases use, and purchases give the unit cost.

Plan shape for the payout report, the shop's main question:

1. lines join their active orders: one shuffle on the order id, the only
   step whose cost grows with the number of lines;
2. the joined lines are summed per exact (seller spelling, product
   spelling, paid) -- a hash aggregation with map-side combining, so a
   seller or product holding a large share of the lines is reduced inside
   each task before anything is shuffled;
3. that small result is matched to the catalog and its costs, and rolled
   up per seller with case and accents ignored.

Matching to the catalog after summing is exact: the match depends only on
the product spelling, and a display name held by two catalog rows repeats
the summed row, which counts its lines twice as required.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.functions.collation import is_active_status, name_key, shown_spelling, status_is
from fundbook.functions.money import FUND_RATE, SELLER_RATE, cents, rate, sum_money, sum_units
from fundbook.operators.relational import positions_small
from fundbook.sources.schemas import MONEY, MONEY_SUM


def active_orders(orders: DataFrame) -> DataFrame:
    """Orders that count in sales: status neither NULL nor Cancelled."""
    return orders.filter(is_active_status("status"))


def unit_costs(purchases: DataFrame) -> DataFrame:
    """Unit cost per stock name: the highest price ever paid for it.

    One row per stock name (case and accents ignored, NULL one group),
    shown with its smallest spelling.  No averaging or batch costing.
    """
    exact = purchases.groupBy("product_name").agg(F.max("unit_purchase_price").alias("_cost"))
    return exact.groupBy(name_key("product_name").alias("_k")).agg(
        shown_spelling("product_name").alias("product_name"),
        F.max("_cost").cast(MONEY).alias("unit_cost"),
    ).drop("_k")


def sale_prices(purchases: DataFrame) -> DataFrame:
    """Suggested booth price per stock name: the highest recorded sale price."""
    exact = purchases.groupBy("product_name").agg(F.max("unit_sale_price").alias("_price"))
    return exact.groupBy(name_key("product_name").alias("_k")).agg(
        shown_spelling("product_name").alias("product_name"),
        F.max("_price").cast(MONEY).alias("sale_price"),
    ).drop("_k")


def catalog_with_costs(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog rows (display name, stock name) with the stock item's unit
    cost, 0 when it was never purchased.

    Costs are one row per stock name, so the left join keeps exactly one
    row per catalog row and the result is as small as the catalog.
    """
    costs = unit_costs(purchases).select(
        name_key("product_name").alias("_cost_key"), F.col("unit_cost")
    )
    catalog = products.select("name", "internal_name")
    return catalog.join(
        costs, name_key(catalog["internal_name"]) == costs["_cost_key"], "left"
    ).select(
        "name",
        "internal_name",
        F.coalesce("unit_cost", F.lit(Decimal("0.00"))).cast(MONEY).alias("unit_cost"),
    )


def active_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order exists and is active, with the order's seller and
    a paid flag."""
    lines = items.select("order_id", "product_name", "quantity", "subtotal")
    heads = active_orders(orders).select(
        F.col("id").alias("_order_id"), "scout_name", status_is("status", "Paid").alias("paid")
    )
    return lines.join(heads, lines["order_id"] == heads["_order_id"], "inner").drop("_order_id")


def spelling_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and sales of active lines per exact seller spelling, product
    spelling and paid flag.  ``qty`` and ``sales`` are NULL-safe sums."""
    return active_lines(items, orders).groupBy("scout_name", "product_name", "paid").agg(
        sum_units("quantity").alias("qty"),
        sum_money("subtotal").alias("sales"),
    )


def matched_totals(items: DataFrame, orders: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """:func:`spelling_totals` matched to every catalog row sharing the
    display name (case and accents ignored), with stock name and unit cost.
    Unmatched spellings drop out."""
    totals = spelling_totals(items, orders)
    catalog = catalog_with_costs(products, purchases)
    return totals.join(catalog, name_key(totals["product_name"]) == name_key(catalog["name"]), "inner")


def seller_product_sales(items: DataFrame, orders: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per seller and stock name: units and sales in total and paid, unit
    cost, paid cost of goods and paid profit."""
    paid = F.col("paid")
    out = matched_totals(items, orders, products, purchases).groupBy(
        name_key("scout_name").alias("_seller"), name_key("internal_name").alias("_item")
    ).agg(
        shown_spelling("scout_name").alias("scout_name"),
        shown_spelling("internal_name").alias("internal_name"),
        sum_units("qty").alias("total_qty"),
        sum_money("sales").alias("total_sales"),
        sum_units(F.when(paid, F.col("qty"))).alias("paid_qty"),
        sum_money(F.when(paid, F.col("sales"))).alias("paid_sales"),
        F.max("unit_cost").cast(MONEY).alias("unit_cost"),
    )
    paid_cogs = (F.col("paid_qty").cast("decimal(20,0)") * F.col("unit_cost")).cast(MONEY_SUM)
    return out.select(
        "scout_name",
        "internal_name",
        "total_qty",
        "total_sales",
        "paid_qty",
        "paid_sales",
        "unit_cost",
        paid_cogs.alias("paid_cogs"),
        (F.col("paid_sales") - paid_cogs).cast(MONEY_SUM).alias("paid_profit"),
    )


def profit_split(df: DataFrame, profit: str, fund_rate: Decimal = FUND_RATE, seller_rate: Decimal = SELLER_RATE) -> DataFrame:
    """Add ``fund_amount`` and ``seller_amount``: the fund's and the
    seller's share of ``profit``, each rounded to cents.  Losses split the
    same way."""
    return df.withColumns(
        {
            "fund_amount": cents(F.col(profit) * rate(fund_rate)),
            "seller_amount": cents(F.col(profit) * rate(seller_rate)),
        }
    )


def seller_payouts(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    fund_rate: Decimal = FUND_RATE,
    seller_rate: Decimal = SELLER_RATE,
) -> DataFrame:
    """How much each seller is owed from online orders.

    Per seller: all sales, paid sales, cost of paid goods (paid units times
    the stock item's highest purchase price), paid profit, and the split of
    that profit between the fund and the seller.
    """
    paid = F.col("paid")
    cogs = F.col("qty").cast("decimal(20,0)") * F.col("unit_cost")
    out = matched_totals(items, orders, products, purchases).groupBy(
        name_key("scout_name").alias("_seller")
    ).agg(
        shown_spelling("scout_name").alias("scout_name"),
        sum_money("sales").alias("total_sales"),
        sum_money(F.when(paid, F.col("sales"))).alias("paid_sales"),
        F.coalesce(F.sum(F.when(paid, cogs)), F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias("paid_cogs"),
    )
    out = out.select(
        "scout_name",
        "total_sales",
        "paid_sales",
        "paid_cogs",
        (F.col("paid_sales") - F.col("paid_cogs")).cast(MONEY_SUM).alias("paid_profit"),
    )
    return profit_split(out, "paid_profit", fund_rate, seller_rate)


def seller_order_totals(orders: DataFrame) -> DataFrame:
    """Summed header totals and order counts per seller over active orders,
    paid or not.  Summed per exact spelling first, then per seller."""
    exact = active_orders(orders).groupBy("scout_name").agg(
        sum_money("total_amount").alias("_sales"), F.count(F.lit(1)).alias("_n")
    )
    return exact.groupBy(name_key("scout_name").alias("_seller")).agg(
        shown_spelling("scout_name").alias("scout_name"),
        sum_money("_sales").alias("total_sales"),
        F.sum("_n").cast("bigint").alias("order_count"),
    ).drop("_seller")


# Medals for the first three places of the leaderboard.
MEDALS = ["🥇", "🥈", "🥉"]


def seller_leaderboard(orders: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` sellers by summed order totals, with ranks and medals.

    Ties go to the smaller name in binary order, NULL last; ranks are never
    shared.  The top-k step keeps only ``k`` rows per task before the final
    merge.
    """
    order = [F.col("total_sales").desc(), F.col("scout_name").asc_nulls_last()]
    top = seller_order_totals(orders).orderBy(*order).limit(k)
    medals = F.array(*[F.lit(m) for m in MEDALS])
    ranked = positions_small(top, order, "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.when(F.col("rank") <= len(MEDALS), F.element_at(medals, F.col("rank").cast("int"))).alias("medal"),
        "scout_name",
        "total_sales",
        "order_count",
    )


def sales_totals(orders: DataFrame) -> DataFrame:
    """Shop-wide online sales: summed totals and count of active orders.
    Always one row; zeros when there are no active orders."""
    return active_orders(orders).agg(
        sum_money("total_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
    )
