"""Reports on a few rows each, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fundbook.operators import  orders, quality
from fundbook.plans import stock as stock_plans
from tests import example


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_admin_listing(spark):
    got = orders.order_admin_listing(example.frame(spark, "shop_orders"), example.frame(spark, "order_items")).collect()
    assert sorted((r.position, r.id, r.label, r.line_count, r.units, r.can_split) for r in got) == [
        (1, 7, "Paid", 0, 0, False),
        (2, 5, "Pending", 1, 5, True),
        (3, 3, "Paid", 2, 3, False),
        (4, 2, "Pending", 2, 5, True),
        (5, 1, "Paid", 2, 6, False),
    ]
    lines = {r.id: [tuple(x) for x in r.lines] for r in got}
    assert lines[7] == [] and lines[5] == [(8, "Jerky Twin Pack", 5, D("15.00"))]


def test_sales_detail_puts_lines_without_order_first(spark):
    items = [*example.ROWS["order_items"], (11, 5, "Cocoa Bar", 3, None, D("10.00")), (12, 5, "Cocoa Bar", 0, None, D("1.00"))]
    heads = [(8, None, None, "ANA", None, None, at("2026-06-09"), "Paid", None, None), *example.ROWS["shop_orders"]]
    items.append((13, 8, "Cocoa Bar", 1, None, D("5.00")))
    out = orders.seller_sales_detail(example.frame(spark, "order_items", items), example.frame(spark, "shop_orders", heads))
    got = sorted(out.collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 14))
    # Ana's newest order is stored under another spelling.
    assert [r.item_id for r in got] == [10, 13, 3, 4, 1, 2, 7, 5, 6, 8, 11, 12, 9]
    assert [r.item_id for r in got if r.first_of_seller] == [10, 13, 7, 8, 9]
    assert [r.item_id for r in got if r.first_of_order] == [10, 13, 3, 1, 7, 5, 8, 9]
    assert {r.item_id: r.unit_price for r in got if r.item_id in (8, 11, 12)} == {8: D("3.00"), 11: D("3.33"), 12: None}


def test_order_lookup_by_checkout_email(spark):
    emails = [" A@Example.org\n", "a@example.org", "a@example.org ", " \t", None, "nobody@example.org"]
    forms = example.frame(spark, "checkouts", [(i, i, None, e, None, None, None, None) for i, e in enumerate(emails)])
    got = orders.customer_order_lookup(forms, example.frame(spark, "shop_orders"), example.frame(spark, "order_items")).collect()
    assert sorted((r.lookup_email, r.rank_in_email, r.id) for r in got) == [
        (email, rank, order) for email in ("A@Example.org", "a@example.org") for rank, order in ((1, 4), (2, 3), (3, 1))
    ]
    assert {len(r.lines) for r in got if r.id == 3} == {2} and got[0].lines[0].product_name


def test_labels_of_missing_parts(spark):
    got = {r.id: tuple(r)[1:] for r in orders.order_labels(example.frame(spark, "shop_orders"), example.frame(spark, "order_items")).collect()}
    assert got[1] == ("PAID", "paid", "Paid (Venmo)", ["4x Jerky Twin Pack", "2x Cocoa Bar"])
    assert got[6] == ("", "", " (Cash)", ["1x Jerky Twin Pack"]) and got[7][3] == []


def test_recomputed_totals(spark):
    head = lambda i, total: (i, None, None, None, None, total, None, None, None, None)
    heads = example.frame(spark, "shop_orders", [head(1, D("5.00")), head(2, None), head(3, D("0.00")), head(4, D("7.00"))])
    lines = [(1, 1, "x", 1, None, D("2.00")), (2, 1, "x", 1, None, None), (3, 4, "x", 1, None, D("3.00")), (4, 4, "y", 1, None, D("4.00")), (5, None, "x", 1, None, D("9.00"))]
    got = orders.recompute_order_totals(heads, example.frame(spark, "order_items", lines)).collect()
    assert {(r.id, r.line_total, r.differs) for r in got} == {
        (1, D("2.00"), True), (2, D("0.00"), True), (3, D("0.00"), False), (4, D("7.00"), False),
    }


def test_key_violations(spark):
    heads = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    items = spark.createDataFrame([(1, 1), (1, 2), (2, 9), (3, None)], "id long, order_id long")
    got = quality.key_violations(heads, items, spark.createDataFrame([(5,)], "id long")).collect()
    assert {tuple(r) for r in got} == {
        ("shop_orders", "repeated_id", 1, 2), ("shop_orders", "null_id", None, 2),
        ("order_items", "repeated_id", 1, 2), ("order_items", "orphan_line", 2, 1),
    } and len(got) == 4


def test_checkout_reasons(spark):
    forms = [
        (1, 1, " Ann", "a@b.org\n", "1 Elm St", "Ana", "Venmo", None),
        (1, 2, " \n", "a@b", "", "Ana", "venmo", None),
        (2, 3, "x" * 256, "a@b.org", "2 Elm St", "\t", "Cash", None),
        (3, 4, "Ann", "a@b@c.org", "2 Elm St", "Ana", None, "c" * 255),
    ]
    got = {r.seq: (r.valid, r.reasons) for r in quality.validate_checkouts(example.frame(spark, "checkouts", forms)).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["bad_email", "bad_payment", "missing_address", "missing_name"]),
        3: (False, ["missing_seller", "too_long"]),
        4: (False, ["bad_email", "bad_payment"]),
    }


def test_ledger_rules(spark):
    day = dt.date(2026, 6, 6)
    rows = {
        "purchases": [(1, None, "Pat", " ", None, None, 0, None), (2, day, "Pat", "Jerky", D("1.00"), None, 1, None)],
        "shift_sales": [(1, day, "other", "Jerky", -1, None, None, None), (2, day, "Other", "Jerky", 0, None, None, None)],
        "shift_venmo_only": [(1, None, None, None, None)],
        "scout_shifts": [(1, "\t", None, "c" * 1001), (2, "Ana", 0, "c" * 1000)],
    }
    rejected = {table: quality.split_valid(example.frame(spark, table, some), table)[1].collect() for table, some in rows.items()}
    assert {t: [(r.row_id, r.reasons) for r in found] for t, found in rejected.items()} == {
        "purchases": [(1, ["bad_quantity", "missing_cost", "missing_date", "missing_product"])],
        "shift_sales": [(1, ["bad_quantity", "bad_slot"])],
        "shift_venmo_only": [(1, ["missing_amount"])],
        "scout_shifts": [(1, ["bad_shifts", "missing_name", "too_long"])],
    }


def test_split_orders_and_a_cycle(spark):
    told = {
        1: ("10.00", None), 2: ("5.00", "Split from Order #1. Thanks"), 3: (None, "Split from Order #2. "), 4: ("1.00", "Split from Order #99. "),
        5: ("1.00", "Split from Order #6. "), 6: ("1.00", "Split from Order #5. "), 7: ("1.00", "split from Order #1. "),
    }
    heads = [(i, None, None, None, None, D(total) if total else None, None, None, None, text) for i, (total, text) in told.items()]
    got = orders.split_order_lineage(example.frame(spark, "shop_orders", heads)).collect()
    assert {tuple(r) for r in got} == {
        (1, 1, 0, D("15.00")), (2, 1, 1, D("15.00")), (3, 1, 2, D("15.00")), (5, None, None, None), (6, None, None, None),
    }


def test_unmatched_names_fold_case(spark):
    more = [(11, 2, "RETIRED item", 2, None, D("14.00")), (12, 2, None, None, None, None), (13, 4, "Gone", 1, None, D("1.00"))]
    items = example.frame(spark, "order_items", example.ROWS["order_items"] + more)
    got = orders.unmatched_order_lines(items, example.frame(spark, "shop_orders"), example.frame(spark, "products")).collect()
    assert {tuple(r) for r in got} == {("RETIRED item", 2, 3, D("21.00"), D("7.00")), (None, 1, 0, D("0.00"), D("0.00"))}


def test_reorder_list(spark, example_dir):
    got = stock_plans.low_stock_items(spark, example_dir).collect()
    assert {tuple(r) for r in got} == {
        ("Cocoa", -1, "out", D("2.00"), dt.date(2026, 5, 2), "Lee"), ("Jerky", 8, "low", D("1.25"), dt.date(2026, 5, 1), "Pat"),
    }
