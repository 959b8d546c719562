"""Stock handed out in order, product pairs and outdated names, on small
tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fundbook.operators import allocation, baskets
from fundbook.sources.schemas import SCHEMAS


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def shop(spark):
    day = lambda n: dt.date(2026, 5, n)
    bought = lambda i, n, product, price, qty: dict(
        row_id=i, purchase_date=day(n) if n else None, product_name=product, unit_purchase_price=price, qty_purchased=qty
    )
    purchases = table(
        spark, "purchases",
        bought(1, 2, "Cocoa", D("2.00"), 5), bought(2, 1, "COCOA", D("1.00"), 4), bought(3, 3, "cocoa", None, 2),
        bought(4, None, "Cocoa", D("9.00"), -3), bought(5, 1, None, D("1.00"), 7),
    )
    sold = lambda i, n, qty: dict(row_id=i, shift_date=day(n), product_name="Cocoa", qty_sold=qty)
    shift_sales = table(spark, "shift_sales", sold(1, 2, 3), sold(2, 1, 0), sold(3, 4, 1))
    products = table(
        spark, "products", dict(id=1, name="Cocoa Bar", internal_name="Cocoa"), dict(id=2, name="Tea Box", internal_name=None),
        dict(id=3, name="Large Cocoa Bar Pack", internal_name="Cocoa"),
    )
    # 03:00 UTC on May 3 is still May 2 at the shop.
    order = lambda i, n, status="Paid", note=None: dict(
        id=i, status=status, order_date=dt.datetime(2026, 5, n, 3) if n else None, comments=note
    )
    orders = table(
        spark, "shop_orders", order(1, 3), order(2, 5), order(3, None, "Pending"), order(4, 1, "cancelled"),
        order(5, 6, note="Split from Order #1. "),
    )
    line = lambda i, o, product, qty: dict(id=i, order_id=o, product_name=product, quantity=qty, subtotal=D("1.00"))
    items = table(
        spark, "order_items",
        line(1, 1, "cocoa bar", 4), line(2, 2, "Cocoa Bar", 5), line(3, 2, "Tea Box", 1), line(4, 3, "Old Thing", 2),
        line(5, 4, "Cocoa Bar", 9), line(6, 5, "Tea Box", None), line(7, 5, "Bar of Cocoa", -1),
    )
    return purchases, shift_sales, items, orders, products


def test_sales_take_the_oldest_stock(spark):
    rows = {(r.source, r.sale_id): (r.units, r.cost, r.uncosted_units) for r in allocation.sale_batch_costs(*shop(spark)).collect()}
    # Stock: 4 at 1.00, 5 at 2.00, 2 without a price.
    assert rows == {
        ("booth", 1): (3, D("3.00"), 0),
        ("online", 1): (4, D("7.00"), 0),
        ("booth", 3): (1, D("2.00"), 0),
        ("online", 2): (5, D("2.00"), 2),
    }


def test_orders_filled_oldest_first(spark):
    # Cocoa left for orders: 8 bought on balance, 4 sold at booths.
    rows = sorted(tuple(r) for r in allocation.order_fulfilment_plan(*shop(spark)).collect())
    assert rows == [(1, 4, 0, True), (2, 6, 6, False), (3, 2, 2, False), (5, 0, 0, True)]


def test_pairs_share_a_basket_across_split_orders(spark):
    _, _, items, orders, _ = shop(spark)
    rows = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(items, orders).collect()}
    # Baskets: order 1 with its split order 5, order 2, order 3.
    assert rows == {
        ("Bar of Cocoa", "Cocoa Bar"): (1, 1, 2, 1.5),
        ("Bar of Cocoa", "Tea Box"): (1, 1, 2, 1.5),
        ("Cocoa Bar", "Tea Box"): (2, 2, 2, 1.5),
    }


def test_costs_of_repeated_and_undated_sales(spark):
    """Rows that come twice are two sales; each begins where the one before it ends."""
    bought = lambda i, product, price, qty: dict(row_id=i, product_name=product, unit_purchase_price=price, qty_purchased=qty)
    purchases = table(
        spark, "purchases", bought(1, "Jerky", D("1.00"), 3), bought(2, "jerky", None, 2), bought(3, "JERKY", D("4.00"), 4),
        bought(4, None, D("9.00"), 9), bought(5, "Mix", D("2.00"), None),
    )
    sold = lambda i, product, qty, day=dt.date(2026, 6, 6): dict(row_id=i, shift_date=day, product_name=product, qty_sold=qty)
    shift_sales = table(
        spark, "shift_sales", sold(1, "Jerky", 2), sold(1, "Jerky", 2), sold(2, "Jérky", 2, None), sold(3, "Jerky", 5),
        sold(4, "Mix", 1), sold(5, None, 1), sold(6, "Jerky", None),
    )
    rows = allocation.sale_batch_costs(purchases, shift_sales, *[table(spark, t) for t in ("order_items", "shop_orders", "products")]).collect()
    assert sorted((r.sale_id, r.product_name, r.units, r.cost, r.uncosted_units) for r in rows) == [
        (1, "JERKY", 2, D("1.00"), 0), (1, "JERKY", 2, D("4.00"), 0), (2, "JERKY", 2, D("2.00"), 0), (3, "JERKY", 5, D("12.00"), 2),
        (4, "Mix", 1, D("0.00"), 1),
    ]
