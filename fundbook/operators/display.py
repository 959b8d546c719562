"""Display columns computed over whole tables: local dates, calendar
labels, formatted amounts, cleaned form text, escaped text, seller keys,
restore statements and payment links.

Each is a projection of built-in expressions, so it runs in the same
generated code as the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.functions.dates import (
    DATE_PATTERN,
    DATETIME_PATTERN,
    ISO_DATE_PATTERN,
    LONG_DATE_PATTERN,
    SHOP_ZONE,
    calendar_text,
    local_text,
)
from fundbook.functions.money import format_amount
from fundbook.functions.text import ENTRY_TRIM_CHARS, html_escape, md5_hex, strip_chars, url_component
from fundbook.operators.changes import PURCHASE_COLUMNS, restore_statement

CHECKOUT_TEXT = ["name", "email", "address", "scout_name", "payment", "comments"]
ORDER_TEXT = ["customer_name", "email", "scout_name", "address", "comments"]


def localize_order_dates(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Each order's UTC timestamp as local date-time and date text."""
    return orders.select(
        "id",
        local_text("order_date", DATETIME_PATTERN, zone).alias("local_datetime"),
        local_text("order_date", DATE_PATTERN, zone).alias("local_date"),
    )


def calendar_labels(purchases: DataFrame, shift_sales: DataFrame) -> DataFrame:
    """ISO key, short label and long weekday label for every ledger date,
    never shifted by a zone."""

    def labels(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "row_id",
            calendar_text(col, ISO_DATE_PATTERN).alias("iso"),
            calendar_text(col, DATE_PATTERN).alias("short"),
            calendar_text(col, LONG_DATE_PATTERN).alias("long"),
        )

    return labels(purchases, "purchases", "purchase_date").unionByName(
        labels(shift_sales, "shift_sales", "shift_date")
    )


def format_purchase_amounts(purchases: DataFrame) -> DataFrame:
    """Purchase amounts as display text: units without decimals, unit cost
    to cents, line cost to cents in parentheses; NULL gives ''."""
    cost = F.col("qty_purchased").cast("decimal(10,0)") * F.col("unit_purchase_price")
    return purchases.select(
        "row_id",
        F.coalesce(format_amount("qty_purchased", 0), F.lit("")).alias("qty_text"),
        F.coalesce(format_amount("unit_purchase_price", 2), F.lit("")).alias("unit_cost_text"),
        F.coalesce(F.concat(F.lit("("), format_amount(cost, 2), F.lit(")")), F.lit("")).alias("total_cost_text"),
    )


def normalize_entries(checkouts: DataFrame) -> DataFrame:
    """Checkout text cleaned as the shop does before use: white space,
    NUL and vertical tabs stripped from both ends, NULL as ''.  The text
    '0' stays '0'; case and Unicode are kept."""
    return checkouts.select(
        "cart_id",
        "seq",
        *[F.coalesce(strip_chars(c, ENTRY_TRIM_CHARS), F.lit("")).alias(c) for c in CHECKOUT_TEXT],
    )


def escape_text_columns(orders: DataFrame, columns: list[str] = ORDER_TEXT) -> DataFrame:
    """Customer-entered order text HTML-escaped as before storing an
    order; already escaped text is escaped again, NULL stays NULL."""
    return orders.select("id", *[html_escape(c).alias(c) for c in columns])


def seller_keys(orders: DataFrame) -> DataFrame:
    """A stable key per exact seller text: the MD5 of its UTF-8 bytes."""
    names = orders.select("scout_name").filter(F.col("scout_name").isNotNull()).distinct()
    return names.select("scout_name", md5_hex("scout_name").alias("seller_key"))


def restore_statements(purchases: DataFrame, prefix: str | None = None) -> DataFrame:
    """Each purchase row as the INSERT statement that would restore it."""
    return purchases.select(
        "row_id", restore_statement(purchases, "purchases", PURCHASE_COLUMNS, prefix).alias("statement")
    )


def payment_links(orders: DataFrame, base_url: str, note_prefix: str, recipient: str) -> DataFrame:
    """A payment link for every order paid by Venmo, carrying the amount
    and a note that names the seller.  ``note_prefix`` is already
    URL-encoded; the seller name is encoded here."""
    amount = F.coalesce(F.col("total_amount").cast("string"), F.lit(""))
    seller = F.coalesce(url_component(F.col("scout_name")), F.lit(""))
    url = F.concat(
        F.lit(base_url),
        F.lit("?amount="),
        amount,
        F.lit("&note="),
        F.lit(note_prefix),
        seller,
        F.lit("&recipients="),
        F.lit(recipient),
    )
    return orders.filter(F.col("payment_mode") == "Venmo").select("id", url.alias("url"))
