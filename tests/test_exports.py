"""CSV exports: written in order by several tasks, read back in file order,
and equal to one CSV when the parts are concatenated."""

from __future__ import annotations

import csv
import glob
import io
from decimal import Decimal as D

from fundbook.operators import relational
from fundbook.plans import exports
from tests import example


def _concatenated(path):
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*.csv")))
    return list(csv.reader(io.StringIO(text)))


def test_order_info_round_trip(spark, scratch):
    # made-up customers with awkward text for the test
    rows = [
        (1, 'Jo "JJ" Lee', "a@example.org", "Ana", "Venmo", D("1234.50"), example._ts("2026-04-16 05:30:00"), "Paid", "1 Main St,\nApt 2", " note "),
        (2, "Kim", None, None, "Cash", D("0.50"), None, "Pending", None, None),
        (3, "Lou", None, "Ben", "Cash", D("9.00"), example._ts("2026-04-17 05:30:00"), "Cancelled", None, None),
        (4, "Max", None, "Ben", "Cash", D("2.00"), example._ts("2026-04-18 05:30:00"), None, None, None),
    ]
    example.write_tables(spark, scratch, {"shop_orders": rows})
    out = exports.order_info_export(spark, scratch, run_date="2026-04-20", out_dir=f"{scratch}/out").orderBy("position").collect()
    assert [r.order_id for r in out] == ["1", "2", "=="]
    assert out[0].date == "Apr 15, 2026 10:30 PM"
    assert out[0].customer == 'Jo "JJ" Lee' and out[0].address == "1 Main St,\nApt 2" and out[0].comments == " note "
    assert out[1].date == "" and out[1].email == ""
    assert (out[2].total, out[2].comments, out[2].status) == ("1,235.00", "Total Sales", "==")
    lines = _concatenated(f"{scratch}/out/order_info_2026-04-20.csv")
    assert lines[0] == exports.ORDER_INFO_HEADER
    assert [row[0] for row in lines[1:]] == ["1", "2", "=="]


def test_product_totals_footer(spark, example_dir, scratch):
    out = exports.product_totals_export(spark, example_dir, run_date="2026-06-30", out_dir=scratch).orderBy("position").collect()
    assert [(r.status, r.product_name, r.total_qty) for r in out][:2] == [("", "Cocoa Bar", "1"), ("", "Jerky Twin Pack", "1")]
    assert (out[-1].status, out[-1].product_name, out[-1].total_qty) == ("== TOTAL ==", "== All Products ==", "26")
    assert [r.position for r in out] == list(range(1, len(out) + 1))


def test_seller_lines_order(spark, example_dir, scratch):
    out = exports.seller_lines_export(spark, example_dir, run_date="2026-06-30", out_dir=scratch).orderBy("position").collect()
    assert [r.scout for r in out][:1] == [""]
    assert [(r.scout, r.product, r.qty, r.subtotal) for r in out[1:3]] == [
        ("Ana", "Jerky Twin Pack", "3", "9.00"),
        ("Ana", "Cocoa Bar", "2", "10.00"),
    ]
    assert len(out) == 10


def test_seller_lines_with_missing_and_repeated_values(spark, scratch):
    order = lambda i, seller, day: (i, "Kim", None, seller, None, None, day and example._ts(day), "Cancelled", None, "")
    early, late = "2026-04-16 05:30:00", "2026-04-17 05:30:00"
    orders = [order(1, "Zoé", early), order(2, "zoe", late), order(3, "Ana", None), order(4, "Ana", early), order(5, None, early), order(4, "Ana", early)]
    lines = [(i, o, name, None, None, D("1.00")) for i, o, name in [(1, 1, "a"), (2, 2, None), (3, 3, "c"), (4, 4, "d"), (5, 5, "e"), (6, 99, "f"), (7, None, "g"), (8, 2, "h")]]
    example.write_tables(spark, scratch, {"shop_orders": orders, "order_items": lines})
    out = exports.seller_lines_export(spark, scratch, run_date="2026-04-20", out_dir=f"{scratch}/out").orderBy("position").collect()
    assert [(r.position, r.scout, r.product, r.order_date[:6]) for r in out] == [
        (1, "", "e", "Apr 15"), (2, "", "f", ""), (3, "", "g", ""), (4, "Ana", "d", "Apr 15"), (5, "Ana", "d", "Apr 15"),
        (6, "Ana", "c", ""), (7, "zoe", "", "Apr 16"), (8, "zoe", "h", "Apr 16"), (9, "Zoé", "a", "Apr 15"),
    ]


def test_export_rows_are_numbered_where_they_are_read(spark, example_dir, scratch, monkeypatch, capsys):
    """Reading an export back neither moves nor sorts its rows."""
    stored, store = [], relational.materialize
    monkeypatch.setattr(relational, "materialize", lambda df, label: stored.append(df) or store(df, label))
    exports.seller_lines_export(spark, example_dir, run_date="2026-06-30", out_dir=scratch)
    capsys.readouterr()
    stored[-1].explain()
    plan = capsys.readouterr().out
    assert "csv" in plan and "Exchange" not in plan and "Sort" not in plan
