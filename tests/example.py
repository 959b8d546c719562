"""The worked example: a small shop with hand-checked results.

Jerky has two purchase prices; Mix is in the catalog but never bought;
Popcorn is bought but never sold.  Line 6 names a retired product, line 10
has no order and order 7 has no lines.  Takings row 2 replaces row 1, row
3 exceeds its slot's money and row 4 belongs to a slot without sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from fundbook.sources.schemas import SCHEMAS


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


ROWS = {
    "products": [
        (1, "Jerky Twin Pack", "Jerky", D("3.00"), None, True),
        (2, "Cocoa Bar", "Cocoa", D("5.00"), None, True),
        (3, "Trail Mix Bag", "Mix", D("4.00"), None, False),
    ],
    "purchases": [
        (1, _d("2026-05-01"), "Pat", "Jerky", D("1.00"), D("3.00"), 20, None),
        (2, _d("2026-05-01"), "Pat", "Jerky", D("1.25"), D("2.50"), 10, None),
        (3, _d("2026-05-02"), "Lee", "Cocoa", D("2.00"), D("5.00"), 10, None),
        (4, _d("2026-05-03"), "Lee", "Popcorn", D("0.50"), None, 10, None),
    ],
    "shop_orders": [
        (1, None, "a@example.org", "Ana", "Venmo", D("22.00"), _ts("2026-06-01 03:30:00"), "Paid", None, None),
        (2, None, "b@example.org", "Ana", "Cash", D("19.00"), _ts("2026-06-02 18:00:00"), "Pending", None, None),
        (3, None, "a@example.org", "Ben", "Cash", D("15.00"), _ts("2026-06-03 18:00:00"), "Paid", None, None),
        (4, None, "a@example.org", "Ben", "Venmo", D("25.00"), _ts("2026-06-04 18:00:00"), "Cancelled", None, None),
        (5, None, "c@example.org", "Cy", "Cash", D("15.00"), _ts("2026-06-05 18:00:00"), "Pending", None, None),
        (6, None, "d@example.org", "Dee", "Cash", D("3.00"), _ts("2026-06-06 18:00:00"), None, None, None),
        (7, None, "e@example.org", "Eli", "Cash", D("0.00"), _ts("2026-06-07 18:00:00"), "Paid", None, None),
    ],
    "order_items": [
        (1, 1, "Jerky Twin Pack", 4, D("3.00"), D("12.00")),
        (2, 1, "Cocoa Bar", 2, D("5.00"), D("10.00")),
        (3, 2, "Jerky Twin Pack", 3, D("3.00"), D("9.00")),
        (4, 2, "Cocoa Bar", 2, D("5.00"), D("10.00")),
        (5, 3, "Trail Mix Bag", 2, D("4.00"), D("8.00")),
        (6, 3, "Retired Item", 1, D("7.00"), D("7.00")),
        (7, 4, "Cocoa Bar", 5, D("5.00"), D("25.00")),
        (8, 5, "Jerky Twin Pack", 5, None, D("15.00")),
        (9, 6, "Jerky Twin Pack", 1, D("3.00"), D("3.00")),
        (10, None, "Cocoa Bar", 1, D("5.00"), D("5.00")),
    ],
    "shift_sales": [
        (1, _d("2026-06-06"), "11am to 1pm", "Jerky", 6, D("18.00"), D("2.00"), None),
        (2, _d("2026-06-06"), "11am to 1pm", "Cocoa", 4, D("20.00"), D("0.00"), None),
        (3, _d("2026-06-06"), "1pm to 3pm", "Cocoa", 3, D("15.00"), D("5.00"), None),
        (4, _d("2026-06-07"), "Other", "Jerky", 4, D("12.00"), D("0.00"), None),
        (5, _d("2026-06-07"), "Other", "Mix", 1, D("4.00"), D("1.00"), None),
    ],
    "shift_venmo_only": [
        (1, _d("2026-06-06"), "11am to 1pm", D("10.00"), None),
        (2, _d("2026-06-06"), "11am to 1pm", D("15.00"), None),
        (3, _d("2026-06-06"), "1pm to 3pm", D("25.00"), None),
        (4, _d("2026-06-08"), "Other", D("9.00"), None),
    ],
    "scout_shifts": [
        (1, "Ana", 3, None),
        (2, "Ben", 2, None),
        (3, "Ana", 2, None),
        (4, "Cy", 0, None),
    ],
    "cart_events": [],
    "checkouts": [],
    "payments": [],
    "status_changes": [],
    "delete_log": [],
}


def frame(spark: SparkSession, table: str, rows: list[tuple] | None = None) -> DataFrame:
    """A DataFrame of ``table`` with its declared schema."""
    return spark.createDataFrame(ROWS[table] if rows is None else rows, SCHEMAS[table])


def write_tables(spark: SparkSession, folder: str, overrides: dict[str, list[tuple]] | None = None) -> None:
    """Write every example table (or the given rows) as ``<table>.parquet``."""
    for table in SCHEMAS:
        rows = (overrides or {}).get(table, ROWS[table])
        frame(spark, table, rows).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
