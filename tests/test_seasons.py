"""Season reports, ledger entries and the collection list on the worked
example, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from fundbook.operators import orders
from fundbook.plans import  stock
from tests import example

DAY = example._d


def test_stock_timeline_ends_at_what_remains(spark, example_dir):
    rows = stock.stock_timeline(spark, example_dir).orderBy("product_name", "day").collect()
    jerky = [(r.day, r.bought, r.booth_sold, r.online_sold, r.balance) for r in rows if r.product_name == "Jerky"]
    assert jerky == [
        (DAY("2026-05-01"), 30, 0, 0, 30),
        (DAY("2026-05-31"), 0, 0, 4, 26),
        (DAY("2026-06-02"), 0, 0, 3, 23),
        (DAY("2026-06-05"), 0, 0, 5, 18),
        (DAY("2026-06-06"), 0, 6, 0, 12),
        (DAY("2026-06-07"), 0, 4, 0, 8),
    ]
    remaining = {r.product_name: r.remaining for r in stock.inventory_report(spark, example_dir).collect()}
    assert {r.product_name: r.balance for r in rows} == remaining


def test_unpaid_orders_by_seller_and_buyer(spark):
    when = example._ts("2026-06-01 10:00:00")
    row = lambda i, name, email, seller, total, status: (i, name, email, seller, "Cash", total, when + dt.timedelta(days=i), status, None, None)
    rows = [
        row(3, None, " A@example.org\n", "ana", D("2.00"), "pending"),
        row(1, "x", "a@example.org", "Ana", None, "Pending"),
        row(2, " Lee ", " ", "Ana", D("5.00"), "Pending"),
        row(4, "Lee", "lee@example.org", "Ana", D("5.00"), "PAID"),
        row(5, "", None, None, D("1.00"), "Pending"),
    ]
    got = orders.unpaid_balances(example.frame(spark, "shop_orders", rows)).collect()
    day = lambda i: when + dt.timedelta(days=i)
    assert {(r.scout_name, r.buyer): tuple(r)[2:] for r in got} == {
        ("Ana", "a@example.org"): (2, D("2.00"), day(1), [1, 3]),
        ("Ana", "lee"): (1, D("5.00"), day(2), [2]),
        (None, None): (1, D("1.00"), day(5), [5]),
    }
