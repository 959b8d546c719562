"""Seller reports on the worked example and on mixed-case names."""

from __future__ import annotations

from decimal import Decimal as D

from fundbook.operators import orders as order_ops
from fundbook.operators import sellers
from tests import example


def _rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_sales_totals_empty_gives_zero_row(spark):
    empty = example.frame(spark, "shop_orders", [])
    row = sellers.sales_totals(empty).collect()[0]
    assert (row.total_sales, row.order_count) == (D("0.00"), 0)


def test_product_qty_by_status(spark):
    out = order_ops.product_qty_by_status(example.frame(spark, "order_items"), example.frame(spark, "shop_orders"))
    assert _rows(out, "status", "product_name", "total_qty") == sorted(
        [
            (None, "Cocoa Bar", 1),
            (None, "Jerky Twin Pack", 1),
            ("Cancelled", "Cocoa Bar", 5),
            ("Paid", "Cocoa Bar", 2),
            ("Paid", "Jerky Twin Pack", 4),
            ("Paid", "Retired Item", 1),
            ("Paid", "Trail Mix Bag", 2),
            ("Pending", "Cocoa Bar", 2),
            ("Pending", "Jerky Twin Pack", 8),
        ],
        key=repr,
    )


def test_seller_names_fold_case_and_accents(spark):
    orders = example.frame(
        spark,
        "shop_orders",
        [
            (1, None, None, "Remy Jovanović", None, D("10.00"), None, "Paid", None, None),
            (2, None, None, "REMY JOVANOVIC", None, D("5.00"), None, "paid", None, None),
            (3, None, None, " Remy Jovanović", None, D("1.00"), None, "Pending", None, None),
            (4, None, None, None, None, D("2.00"), None, "Pending", None, None),
            (5, None, None, "remy jovanović", None, D("7.00"), None, "CANCELLED", None, None),
        ],
    )
    out = _rows(sellers.seller_order_totals(orders), "scout_name", "total_sales", "order_count")
    # padded spelling stays apart; NULL is its own group; cancelled drops
    assert out == sorted(
        [("REMY JOVANOVIC", D("15.00"), 2), (" Remy Jovanović", D("1.00"), 1), (None, D("2.00"), 1)], key=repr
    )


def test_duplicate_display_name_counts_twice_and_unknown_drops(spark):
    products = example.frame(
        spark,
        "products",
        [(1, "Bar", "Cocoa", D("5.00"), None, True), (2, "bar", "Fudge", D("5.00"), None, True)],
    )
    purchases = example.frame(spark, "purchases", [(1, None, "x", "COCOA", D("2.00"), None, 1, None)])
    orders = example.frame(spark, "shop_orders", [(1, None, None, "Ana", None, D("0"), None, "Paid", None, None)])
    items = example.frame(
        spark, "order_items", [(1, 1, "BAR", 2, None, D("10.00")), (2, 1, "Old Bar", 1, None, D("4.00"))]
    )
    prod = _rows(sellers.seller_product_sales(items, orders, products, purchases), "internal_name", "total_qty", "paid_cogs")
    assert prod == [("Cocoa", 2, D("4.00")), ("Fudge", 2, D("0.00"))]
    pay = sellers.seller_payouts(items, orders, products, purchases).collect()[0]
    assert (pay.total_sales, pay.paid_cogs, pay.paid_profit) == (D("20.00"), D("4.00"), D("16.00"))


def test_losses_split_and_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("-0.05"),), (D("0.05"),)], "p decimal(20,2)")
    out = sellers.profit_split(df, "p").orderBy("p").collect()
    assert [(r.fund_amount, r.seller_amount) for r in out] == [(D("-0.01"), D("-0.05")), (D("0.01"), D("0.05"))]


def test_approx_buyers_exact_for_small_groups(spark):
    rows = [(i, None, f" Buyer{i % 40}@Example.org ", "Ana" if i % 2 else "ANA", None, D("1.00"), None, "Paid", None, None) for i in range(200)]
    rows.append((999, None, "   ", "Ana", None, D("1.00"), None, "Paid", None, None))
    out = order_ops.approx_distinct_buyers(example.frame(spark, "shop_orders", rows)).collect()
    assert [(r.scout_name, r.buyers_estimate) for r in out] == [("ANA", 40.0)]


def test_approx_quantiles_are_order_totals(spark):
    rows = [(i, None, None, "Ana", None, D(i) / 100, None, "Paid", None, None) for i in range(1, 101)]
    out = order_ops.approx_order_value_quantiles(example.frame(spark, "shop_orders", rows)).collect()[0]
    assert (out.order_count, out.p50, out.p90) == (100, D("0.50"), D("0.90"))


def test_payout_plan_stays_in_the_jvm(spark, example_dir, capsys):
    from fundbook.sources.tables import Tables

    t = Tables(spark, example_dir)
    sellers.seller_payouts(t.order_items, t.shop_orders, t.products, t.purchases).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    # lines are summed per exact spelling (hash aggregation) before any
    # case-insensitive matching, which then only sees the small sums
    join_at = plan.index("SortMergeJoin [collate(product_name")
    assert "HashAggregate(keys=[scout_name" in plan[join_at:]
