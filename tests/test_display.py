"""Display columns: local dates across daylight saving, amounts, labels,
escaping, encoding and restore statements."""

from __future__ import annotations

from decimal import Decimal as D

from fundbook.operators import display
from tests import example


def _orders(spark, rows):
    return example.frame(spark, "shop_orders", rows)


def test_local_dates_follow_daylight_saving(spark):
    stamps = ["2026-04-16 05:30:00", "2026-03-08 09:59:00", "2026-03-08 10:00:00", "2026-11-01 08:30:00", "2026-11-01 09:30:00"]
    rows = [(i, None, None, None, None, None, example._ts(s), None, None, None) for i, s in enumerate(stamps)]
    rows.append((9, None, None, None, None, None, None, None, None, None))
    out = {r.id: (r.local_datetime, r.local_date) for r in display.localize_order_dates(_orders(spark, rows)).collect()}
    assert out[0] == ("Apr 15, 2026 10:30 PM", "Apr 15, 2026")
    assert out[1][0] == "Mar 8, 2026 1:59 AM"
    assert out[2][0] == "Mar 8, 2026 3:00 AM"
    assert out[3][0] == out[4][0] == "Nov 1, 2026 1:30 AM"
    assert out[9] == ("", "")


def test_calendar_labels_do_not_shift(spark):
    out = display.calendar_labels(example.frame(spark, "purchases"), example.frame(spark, "shift_sales"))
    row = [r for r in out.collect() if r.source == "shift_sales" and r.row_id == 1][0]
    assert (row.iso, row.short, row.long) == ("2026-06-06", "Jun 6, 2026", "Saturday, June 6, 2026")


def test_format_amounts_round_half_away(spark):
    rows = [
        (1, None, None, None, D("2.35"), None, 1234567, None),
        (2, None, None, None, None, None, None, None),
        (3, None, None, None, D("1.00"), None, -3, None),
    ]
    out = {r.row_id: (r.qty_text, r.unit_cost_text, r.total_cost_text) for r in display.format_purchase_amounts(example.frame(spark, "purchases", rows)).collect()}
    assert out[1] == ("1,234,567", "2.35", "(2,901,232.45)")
    assert out[2] == ("", "", "")
    assert out[3] == ("-3", "1.00", "(-3.00)")
    from fundbook.functions.money import format_amount

    df = spark.createDataFrame([(D("2.345"),), (D("1234567.5"),)], "x decimal(12,3)")
    assert [r[0] for r in df.select(format_amount("x")).collect()] == ["2.35", "1,234,567.50"]


def test_normalize_entries_keeps_inner_text(spark):
    # made-up checkout text for the test
    rows = [(1, 1, "\t Ann \x00", None, " a\nb ", "0", "\x0bVenmo\r\n", "")]
    out = display.normalize_entries(example.frame(spark, "checkouts", rows)).collect()[0]
    assert (out.name, out.email, out.address, out.scout_name, out.payment, out.comments) == ("Ann", "", "a\nb", "0", "Venmo", "")


def test_escape_is_applied_again(spark):
    rows = [(1, "O'Neil & <Co>", None, "&#039;", None, None, None, None, 'say "hi"', None)]
    out = display.escape_text_columns(_orders(spark, rows)).collect()[0]
    assert out.customer_name == "O&#039;Neil &amp; &lt;Co&gt;"
    assert out.scout_name == "&amp;#039;"
    assert out.address == "say &quot;hi&quot;"
    assert out.email is None


def test_payment_links_encode_seller(spark):
    rows = [
        (1, None, None, "Ana María~ *+", "Venmo", D("12.50"), None, None, None, None),
        (2, None, None, "Ben", "Cash", D("1.00"), None, None, None, None),
        (3, None, None, None, "Venmo", None, None, None, None, None),
    ]
    out = {r.id: r.url for r in display.payment_links(_orders(spark, rows), "https://pay.example/p", "Note%20", "shop").collect()}
    assert out == {
        1: "https://pay.example/p?amount=12.50&note=Note%20Ana%20Mar%C3%ADa~%20%2A%2B&recipients=shop",
        3: "https://pay.example/p?amount=&note=Note%20&recipients=shop",
    }


def test_restore_statement_quotes_and_escapes(spark):
    rows = [(1, example._d("2026-05-01"), "Pat O'Hara", "Jerky\\Bites", D("1.00"), None, 20, None)]
    out = display.restore_statements(example.frame(spark, "purchases", rows), "shop").collect()[0]
    assert out.statement == (
        "INSERT INTO shop_purchases (purchase_date, purchaser_name, product_name, unit_purchase_price, "
        "unit_sale_price, qty_purchased, comments) VALUES ('2026-05-01 00:00:00', 'Pat O\\'Hara', "
        "'Jerky\\\\Bites', '1.00', NULL, '20', NULL);"
    )


def test_dates_do_not_depend_on_session_zone(spark):
    rows = [(1, None, None, None, None, None, example._ts("2026-04-16 05:30:00"), None, None, None)]
    orders = _orders(spark, rows)
    before = display.localize_order_dates(orders).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = display.localize_order_dates(orders).collect()
        labels = display.calendar_labels(example.frame(spark, "purchases"), example.frame(spark, "shift_sales")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
    assert {r.iso for r in labels if r.source == "shift_sales" and r.row_id == 1} == {"2026-06-06"}
