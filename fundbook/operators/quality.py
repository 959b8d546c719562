"""Data quality: form rules, ledger rules and key checks.

Validation never drops a row silently.  Each row gets the sorted list of
rules it breaks; rows with an empty list are valid, the others go to a
quarantine table with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundbook.functions.text import FORM_TRIM_CHARS, is_blank, strip_chars
from fundbook.sources.schemas import DEFAULT_TEXT_LIMIT, text_limit

# Payment modes the order form offers (case counts).
PAYMENT_MODES = ["Venmo", "Cash"]
# Booth time slots the shift form offers (exact text).
SHIFT_SLOTS = ["11am to 1pm", "1pm to 3pm", "3pm to 5pm", "Other"]

# An email: one '@', a non-empty local part, and a domain with a dot that
# is neither its first nor its last character; no white space anywhere.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted distinct codes of the checks that fail."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def _too_long(cols: dict[str, int]) -> Column:
    over = [F.coalesce(F.length(F.col(c)) > limit, F.lit(False)) for c, limit in cols.items()]
    out = over[0]
    for cond in over[1:]:
        out = out | cond
    return out


def checkout_reasons(checkouts: DataFrame) -> Column:
    """Reasons a checkout form is rejected, after trimming spaces, tabs and
    line breaks from both ends of every field."""
    t = {c: strip_chars(c, FORM_TRIM_CHARS) for c in ("name", "email", "address", "scout_name", "payment", "comments")}
    email_ok = t["email"].rlike("(?U)" + EMAIL_PATTERN)
    lengths = [F.coalesce(F.length(t[c]) > DEFAULT_TEXT_LIMIT, F.lit(False)) for c in ("name", "email", "address", "scout_name", "comments")]
    lengths.append(F.coalesce(F.length(t["payment"]) > text_limit("checkouts", "payment"), F.lit(False)))
    too_long = lengths[0]
    for cond in lengths[1:]:
        too_long = too_long | cond
    return _reasons(
        [
            ("missing_name", is_blank(t["name"])),
            ("missing_address", is_blank(t["address"])),
            ("missing_seller", is_blank(t["scout_name"])),
            ("bad_email", t["email"].isNull() | ~email_ok),
            ("bad_payment", t["payment"].isNull() | ~t["payment"].isin(*PAYMENT_MODES)),
            ("too_long", too_long),
        ]
    )


def validate_checkouts(checkouts: DataFrame) -> DataFrame:
    """Every checkout form with ``valid`` and its sorted rejection reasons."""
    checked = checkouts.withColumn("reasons", checkout_reasons(checkouts))
    return checked.select("cart_id", "seq", (F.size("reasons") == 0).alias("valid"), "reasons")


def _ledger_rules(table: str) -> list[tuple[str, Column]]:
    blank = is_blank
    if table == "purchases":
        rules = [
            ("missing_purchaser", blank("purchaser_name")),
            ("missing_date", F.col("purchase_date").isNull()),
            ("missing_product", blank("product_name")),
            ("missing_cost", F.col("unit_purchase_price").isNull()),
            ("bad_quantity", F.col("qty_purchased").isNull() | (F.col("qty_purchased") < 1)),
        ]
        texts = {"purchaser_name": 100, "product_name": 100, "comments": DEFAULT_TEXT_LIMIT}
    elif table == "shift_sales":
        rules = [
            ("missing_date", F.col("shift_date").isNull()),
            ("bad_slot", F.col("shift_time").isNull() | ~F.col("shift_time").isin(*SHIFT_SLOTS)),
            ("missing_product", blank("product_name")),
            ("bad_quantity", F.col("qty_sold").isNull() | (F.col("qty_sold") < 0)),
        ]
        texts = {"shift_time": 20, "product_name": 100, "comments": DEFAULT_TEXT_LIMIT}
    elif table == "shift_venmo_only":
        rules = [("missing_amount", F.col("venmo_total").isNull())]
        texts = {"shift_time": 20, "comments": DEFAULT_TEXT_LIMIT}
    elif table == "scout_shifts":
        rules = [
            ("missing_name", blank("scout_name")),
            ("bad_shifts", F.col("shifts").isNull() | (F.col("shifts") < 0)),
        ]
        texts = {"scout_name": 100, "comments": 1000}
    else:
        raise ValueError(f"no entry rules for table {table!r}")
    return rules + [("too_long", _too_long(texts))]


LEDGER_TABLES = ["purchases", "shift_sales", "shift_venmo_only", "scout_shifts"]


def ledger_reasons(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reasons`` column for the entry rules of ``table``."""
    return df.withColumn("reasons", _reasons(_ledger_rules(table)))


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows as stored, rejected rows with source, row_id, reasons)."""
    checked = ledger_reasons(df, table)
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0).select(
        F.lit(table).alias("source"), "row_id", "reasons"
    )
    return valid, rejected


def key_violations(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """What the declared keys would reject: ids held by more than one row,
    NULL ids, and order lines whose order_id names no order."""
    parts = []
    for name, df in (("shop_orders", orders), ("order_items", items), ("products", products)):
        counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
        kind = F.when(F.col("id").isNull(), "null_id").otherwise("repeated_id")
        parts.append(
            counts.filter(F.col("id").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"), kind.alias("kind"), "id", "occurrences"
            )
        )
    ids = orders.select(F.col("id").alias("_oid"))
    orphans = items.filter(F.col("order_id").isNotNull()).join(
        ids, items["order_id"] == ids["_oid"], "left_anti"
    ).select(
        F.lit("order_items").alias("table_name"),
        F.lit("orphan_line").alias("kind"),
        "id",
        F.lit(1).cast("bigint").alias("occurrences"),
    )
    out = parts[0]
    for p in parts[1:] + [orphans]:
        out = out.unionByName(p)
    return out
