"""CSV export jobs: active orders, units per status and product, and
every line by seller.  Each writes one export (see
``fundbook.sources.exports``) and returns its rows read back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.functions.collation import name_key
from fundbook.functions.dates import local_text
from fundbook.functions.money import format_amount, sum_money
from fundbook.operators.orders import lines_with_orders, product_qty_by_status
from fundbook.operators.relational import number_rows, with_total_row
from fundbook.operators.sellers import active_orders
from fundbook.sources.exports import export_name, read_ordered_csv, write_ordered_csv
from fundbook.sources.storage import run_dir
from fundbook.sources.tables import Tables

ORDER_INFO_HEADER = ["Order ID", "Date", "Customer", "Address", "Email", "Scout", "Payment", "Total", "Status", "Comments"]
ORDER_INFO_COLUMNS = ["order_id", "date", "customer", "address", "email", "scout", "payment", "total", "status", "comments"]
PRODUCT_TOTALS_HEADER = ["Status", "Product Name", "Total Quantity Ordered"]
PRODUCT_TOTALS_COLUMNS = ["status", "product_name", "total_qty"]
SELLER_LINES_HEADER = [
    "Scout", "Customer", "Address", "Product", "Qty", "Subtotal", "Status", "Payment Mode", "Order Date", "Comments",
]
SELLER_LINES_COLUMNS = [
    "scout", "customer", "address", "product", "qty", "subtotal", "status", "payment_mode", "order_date", "comments",
]


def _text(col: str) -> F.Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _export(rows: DataFrame, header: list[str], columns: list[str], folder: str, stem: str, run_date: str | None) -> DataFrame:
    path = f"{folder}/{export_name(stem, run_date)}"
    write_ordered_csv(rows, "position", header, columns, path)
    return read_ordered_csv(rows.sparkSession, path, columns)


def order_info_export(spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Active orders newest first with Pacific dates, and a footer holding
    the sales total."""
    orders = active_orders(Tables(spark, tables_dir).shop_orders)
    data = orders.select(
        F.col("id").cast("string").alias("order_id"),
        local_text("order_date").alias("date"),
        _text("customer_name").alias("customer"),
        _text("address").alias("address"),
        _text("email").alias("email"),
        _text("scout_name").alias("scout"),
        _text("payment_mode").alias("payment"),
        _text("total_amount").alias("total"),
        _text("status").alias("status"),
        _text("comments").alias("comments"),
        F.col("order_date"),
        F.col("id"),
    )
    numbered = number_rows(data, [F.col("order_date").desc_nulls_last(), F.col("id").asc()]).drop("order_date", "id")
    count_total = orders.agg(F.count(F.lit(1)).alias("_n"), sum_money("total_amount").alias("_sum"))
    footer = count_total.select(
        (F.col("_n") + 1).alias("position"),
        *[F.lit("==").alias(c) for c in ORDER_INFO_COLUMNS[:7]],
        format_amount("_sum").alias("total"),
        F.lit("==").alias("status"),
        F.lit("Total Sales").alias("comments"),
    )
    rows = numbered.select("position", *ORDER_INFO_COLUMNS).unionByName(footer)
    return _export(rows, ORDER_INFO_HEADER, ORDER_INFO_COLUMNS, out_dir or run_dir(spark, "exports"), "order_info", run_date)


def product_totals_export(spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Units ordered per status and product display name, every status
    included, with a total footer."""
    t = Tables(spark, tables_dir)
    totals = with_total_row(
        product_qty_by_status(t.order_items, t.shop_orders),
        ["total_qty"],
        {"status": "== TOTAL ==", "product_name": "== All Products =="},
    )
    numbered = number_rows(
        totals,
        [(F.col("row_kind") == "total").asc(), F.col("status").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
    )
    rows = numbered.select(
        "position",
        _text("status").alias("status"),
        _text("product_name").alias("product_name"),
        F.col("total_qty").cast("string").alias("total_qty"),
    )
    return _export(rows, PRODUCT_TOTALS_HEADER, PRODUCT_TOTALS_COLUMNS, out_dir or run_dir(spark, "exports"), "product_totals", run_date)


def seller_lines_export(spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every order line with its order header, by seller then newest order
    first; cancelled orders included, no footer."""
    t = Tables(spark, tables_dir)
    joined = lines_with_orders(
        t.order_items.select(F.col("id").alias("_lid"), "order_id", "product_name", "quantity", "subtotal"),
        t.shop_orders.select("id", "scout_name", "customer_name", "address", "status", "payment_mode", "order_date", "comments"),
    )
    header_id = F.when(F.col("has_order"), F.col("order_id"))
    numbered = number_rows(
        joined,
        [name_key("scout_name").asc_nulls_first(), F.col("order_date").desc_nulls_last(), header_id.asc_nulls_first(), F.col("_lid").asc()],
    )
    rows = numbered.select(
        "position",
        _text("scout_name").alias("scout"),
        _text("customer_name").alias("customer"),
        _text("address").alias("address"),
        _text("product_name").alias("product"),
        _text("quantity").alias("qty"),
        _text("subtotal").alias("subtotal"),
        _text("status").alias("status"),
        _text("payment_mode").alias("payment_mode"),
        local_text("order_date").alias("order_date"),
        _text("comments").alias("comments"),
    )
    return _export(rows, SELLER_LINES_HEADER, SELLER_LINES_COLUMNS, out_dir or run_dir(spark, "exports"), "scout_sales", run_date)


# Reference SQL (DuckDB) for the order export read back as text.
ORDER_INFO_EXPORT_SQL = """
WITH a AS (
  SELECT * FROM shop_orders WHERE status IS NOT NULL AND lower(status) <> 'cancelled'
), rows AS (
  SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, id) AS position,
         CAST(id AS VARCHAR) AS order_id,
         coalesce(strftime(timezone('America/Los_Angeles', timezone('UTC', order_date)), '%b %-d, %Y %-I:%M %p'), '') AS date,
         coalesce(customer_name, '') AS customer, coalesce(address, '') AS address, coalesce(email, '') AS email,
         coalesce(scout_name, '') AS scout, coalesce(payment_mode, '') AS payment,
         coalesce(CAST(total_amount AS VARCHAR), '') AS total, coalesce(status, '') AS status,
         coalesce(comments, '') AS comments
  FROM a
)
SELECT CAST(position AS BIGINT) AS position, order_id, date, customer, address, email, scout, payment, total, status, comments
FROM rows
UNION ALL
SELECT CAST(count(*) + 1 AS BIGINT), '==', '==', '==', '==', '==', '==', '==',
       format('{:,.2f}', round(coalesce(sum(total_amount), 0), 2)), '==', 'Total Sales'
FROM a
"""

# Reference SQL (DuckDB) for the units-per-status export read back as text.
PRODUCT_TOTALS_EXPORT_SQL = """
WITH g AS (
  SELECT min(o.status) AS status, min(i.product_name) AS product_name, sum(coalesce(i.quantity, 0)) AS q
  FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.id
  GROUP BY lower(strip_accents(o.status)), lower(strip_accents(i.product_name))
)
SELECT CAST(row_number() OVER (ORDER BY status ASC NULLS FIRST, product_name ASC NULLS FIRST) AS BIGINT) AS position,
       coalesce(status, '') AS status, coalesce(product_name, '') AS product_name, CAST(q AS VARCHAR) AS total_qty
FROM g
UNION ALL
SELECT CAST(count(*) + 1 AS BIGINT), '== TOTAL ==', '== All Products ==', CAST(coalesce(sum(q), 0) AS VARCHAR) FROM g
"""

# Reference SQL (DuckDB) for the lines-by-seller export read back as text.
SELLER_LINES_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(strip_accents(o.scout_name)) ASC NULLS FIRST, o.order_date DESC NULLS LAST,
                                        o.id ASC NULLS FIRST, i.id) AS BIGINT) AS position,
       coalesce(o.scout_name, '') AS scout, coalesce(o.customer_name, '') AS customer, coalesce(o.address, '') AS address,
       coalesce(i.product_name, '') AS product, coalesce(CAST(i.quantity AS VARCHAR), '') AS qty,
       coalesce(CAST(i.subtotal AS VARCHAR), '') AS subtotal, coalesce(o.status, '') AS status,
       coalesce(o.payment_mode, '') AS payment_mode,
       coalesce(strftime(timezone('America/Los_Angeles', timezone('UTC', o.order_date)), '%b %-d, %Y %-I:%M %p'), '') AS order_date,
       coalesce(o.comments, '') AS comments
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.id
"""
