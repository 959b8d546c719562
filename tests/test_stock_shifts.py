"""Stock and booth reports on the worked example."""

from __future__ import annotations

from decimal import Decimal as D
from fundbook.plans import stock as stock_plans
from tests import example


def test_inventory_worked_example(spark, example_dir):
    out = stock_plans.inventory_report(spark, example_dir).orderBy("product_name").collect()
    assert [tuple(r) for r in out] == [
        ("Cocoa", 10, 7, 2, 2, -1, "out"),
        ("Jerky", 30, 10, 4, 8, 8, "low"),
        ("Popcorn", 10, 0, 0, 0, 10, "ok"),
    ]


def test_purchase_history_and_catalog(spark, example_dir):
    hist = stock_plans.purchase_history(spark, example_dir).orderBy("position").collect()
    assert [r.row_id for r in hist] == [4, 3, 1, 2]
    assert hist[2].total_cost == D("20.00")
    cat = stock_plans.catalog_listing(spark, example_dir).orderBy("position").collect()
    assert [r.id for r in cat] == [2, 3, 1]
