"""Declared schemas of the shop's tables.

Every table is read with an explicit ``StructType`` so that nothing is
inferred from the data.  Money is ``decimal(10,2)``; sums of money are
``decimal(20,2)``.  Timestamps are UTC wall-clock values without a zone
(``timestamp_ntz``); ledger dates are plain calendar dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


PRODUCTS = _schema(
    ("id", T.LongType(), False),
    ("name", T.StringType(), True),
    ("internal_name", T.StringType(), True),
    ("price", MONEY, True),
    ("image_url", T.StringType(), True),
    ("is_active", T.BooleanType(), True),
)

SHOP_ORDERS = _schema(
    ("id", T.LongType(), False),
    ("customer_name", T.StringType(), True),
    ("email", T.StringType(), True),
    ("scout_name", T.StringType(), True),
    ("payment_mode", T.StringType(), True),
    ("total_amount", MONEY, True),
    ("order_date", T.TimestampNTZType(), True),
    ("status", T.StringType(), True),
    ("address", T.StringType(), True),
    ("comments", T.StringType(), True),
)

ORDER_ITEMS = _schema(
    ("id", T.LongType(), False),
    ("order_id", T.LongType(), True),
    ("product_name", T.StringType(), True),
    ("quantity", T.IntegerType(), True),
    ("price_per_item", MONEY, True),
    ("subtotal", MONEY, True),
)

CART_EVENTS = _schema(
    ("cart_id", T.LongType(), False),
    ("seq", T.LongType(), False),
    ("ts", T.TimestampNTZType(), False),
    ("action", T.StringType(), False),
    ("product_id", T.LongType(), True),
    ("quantity", T.IntegerType(), True),
)

CHECKOUTS = _schema(
    ("cart_id", T.LongType(), False),
    ("seq", T.LongType(), False),
    ("name", T.StringType(), True),
    ("email", T.StringType(), True),
    ("address", T.StringType(), True),
    ("scout_name", T.StringType(), True),
    ("payment", T.StringType(), True),
    ("comments", T.StringType(), True),
)

PAYMENTS = _schema(
    ("order_id", T.LongType(), False),
    ("item_id", T.LongType(), False),
    ("paid_qty", T.IntegerType(), True),
)

STATUS_CHANGES = _schema(
    ("seq", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("status", T.StringType(), False),
)

PURCHASES = _schema(
    ("row_id", T.LongType(), False),
    ("purchase_date", T.DateType(), True),
    ("purchaser_name", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("unit_purchase_price", MONEY, True),
    ("unit_sale_price", MONEY, True),
    ("qty_purchased", T.IntegerType(), True),
    ("comments", T.StringType(), True),
)

SHIFT_SALES = _schema(
    ("row_id", T.LongType(), False),
    ("shift_date", T.DateType(), True),
    ("shift_time", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("qty_sold", T.IntegerType(), True),
    ("total_sales", MONEY, True),
    ("total_donations", MONEY, True),
    ("comments", T.StringType(), True),
)

SHIFT_VENMO_ONLY = _schema(
    ("row_id", T.LongType(), False),
    ("shift_date", T.DateType(), True),
    ("shift_time", T.StringType(), True),
    ("venmo_total", MONEY, True),
    ("comments", T.StringType(), True),
)

SCOUT_SHIFTS = _schema(
    ("row_id", T.LongType(), False),
    ("scout_name", T.StringType(), True),
    ("shifts", T.IntegerType(), True),
    ("comments", T.StringType(), True),
)

DELETE_LOG = _schema(
    ("log_timestamp", T.TimestampNTZType(), True),
    ("page_name", T.StringType(), True),
    ("log_message", T.StringType(), True),
)

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "cart_events": CART_EVENTS,
    "checkouts": CHECKOUTS,
    "payments": PAYMENTS,
    "status_changes": STATUS_CHANGES,
    "purchases": PURCHASES,
    "shift_sales": SHIFT_SALES,
    "shift_venmo_only": SHIFT_VENMO_ONLY,
    "scout_shifts": SCOUT_SHIFTS,
    "delete_log": DELETE_LOG,
}

# Declared maximum lengths of text columns, by table.  Columns not listed
# hold up to 255 characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "shop_orders": {"status": 20, "payment_mode": 50},
    "checkouts": {"payment": 50},
    "purchases": {"purchaser_name": 100, "product_name": 100},
    "shift_sales": {"shift_time": 20, "product_name": 100},
    "shift_venmo_only": {"shift_time": 20},
    "scout_shifts": {"scout_name": 100, "comments": 1000},
    "products": {"internal_name": 100},
    "delete_log": {"page_name": 100, "log_message": 10000},
}
DEFAULT_TEXT_LIMIT = 255


def text_limit(table: str, column: str) -> int:
    """Declared maximum length of a text column."""
    return TEXT_LIMITS.get(table, {}).get(column, DEFAULT_TEXT_LIMIT)
