"""Stock jobs: inventory, online units per stock item and ledger views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundbook.operators import allocation, display, stock as ops
from fundbook.sources.storage import run_dir, write_table
from fundbook.sources.tables import Tables


def inventory_report(spark: SparkSession, tables_dir: str, low: int = ops.LOW_STOCK, out_dir: str | None = None) -> DataFrame:
    """Stock on hand per purchased product; writes the stock table."""
    t = Tables(spark, tables_dir)
    report = ops.inventory_status(t.purchases, t.shift_sales, t.order_items, t.shop_orders, t.products, low)
    return write_table(report, out_dir or run_dir(spark, "stock"))


def online_units_by_stock_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ordered online per stock item, paid and reserved."""
    t = Tables(spark, tables_dir)
    return ops.online_units_by_stock_item(t.order_items, t.shop_orders, t.products)


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with line cost, newest first."""
    return ops.purchase_history(Tables(spark, tables_dir).purchases)


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product list, dearest first."""
    return ops.catalog_listing(Tables(spark, tables_dir).products)


def format_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase amounts as display text."""
    return display.format_purchase_amounts(Tables(spark, tables_dir).purchases)


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar labels for every ledger date."""
    t = Tables(spark, tables_dir)
    return display.calendar_labels(t.purchases, t.shift_sales)


def restore_statements(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Each purchase row as the INSERT statement that would restore it."""
    return display.restore_statements(Tables(spark, tables_dir).purchases, prefix)


# Reference SQL (DuckDB) for the product list.
CATALOG_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, id) AS BIGINT) AS position,
       id, name, price, image_url, is_active
FROM products
"""

# Reference SQL (DuckDB) for the purchases ledger.
PURCHASE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchase_date DESC NULLS LAST, row_id) AS BIGINT) AS position,
       row_id, purchase_date, purchaser_name, product_name, unit_purchase_price, unit_sale_price,
       qty_purchased, comments,
       CAST(qty_purchased * unit_purchase_price AS DECIMAL(20,2)) AS total_cost
FROM purchases
"""

# Reference SQL (DuckDB) for online units per stock item.
ONLINE_UNITS_SQL = """
WITH lines AS (
  SELECT i.product_name, coalesce(i.quantity, 0) AS q, lower(o.status) = 'paid' AS paid
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id
  WHERE o.status IS NOT NULL AND lower(o.status) <> 'cancelled'
)
SELECT min(p.internal_name) AS internal_name,
       CAST(coalesce(sum(CASE WHEN paid THEN q END), 0) AS BIGINT) AS paid_units,
       CAST(coalesce(sum(CASE WHEN NOT paid THEN q END), 0) AS BIGINT) AS unpaid_units
FROM lines l JOIN products p ON lower(strip_accents(l.product_name)) = lower(strip_accents(p.name))
GROUP BY lower(strip_accents(p.internal_name))
"""

# Reference SQL (DuckDB) for stock on hand.
INVENTORY_SQL = """
WITH bought AS (
  SELECT lower(strip_accents(product_name)) AS k, min(product_name) AS product_name,
         CAST(coalesce(sum(qty_purchased), 0) AS BIGINT) AS total_purchased
  FROM purchases GROUP BY 1
), booth AS (
  SELECT lower(strip_accents(product_name)) AS k, sum(coalesce(qty_sold, 0)) AS shift_sold
  FROM shift_sales WHERE product_name IS NOT NULL GROUP BY 1
), lines AS (
  SELECT i.product_name, coalesce(i.quantity, 0) AS q, lower(o.status) = 'paid' AS paid
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id
  WHERE o.status IS NOT NULL AND lower(o.status) <> 'cancelled'
), online AS (
  SELECT lower(strip_accents(p.internal_name)) AS k,
         sum(CASE WHEN paid THEN q ELSE 0 END) AS paid_units,
         sum(CASE WHEN NOT paid THEN q ELSE 0 END) AS unpaid_units
  FROM lines l JOIN products p ON lower(strip_accents(l.product_name)) = lower(strip_accents(p.name))
  WHERE p.internal_name IS NOT NULL
  GROUP BY 1
), stock AS (
  SELECT b.product_name, b.total_purchased,
         CAST(coalesce(s.shift_sold, 0) AS BIGINT) AS shift_sold,
         CAST(coalesce(o.paid_units, 0) AS BIGINT) AS online_paid,
         CAST(coalesce(o.unpaid_units, 0) AS BIGINT) AS online_unpaid
  FROM bought b LEFT JOIN booth s ON s.k = b.k LEFT JOIN online o ON o.k = b.k
)
SELECT *, total_purchased - shift_sold - online_paid - online_unpaid AS remaining,
       CASE WHEN total_purchased - shift_sold - online_paid - online_unpaid <= 0 THEN 'out'
            WHEN total_purchased - shift_sold - online_paid - online_unpaid < 10 THEN 'low'
            ELSE 'ok' END AS band
FROM stock
"""

# Reference SQL (DuckDB) for calendar labels of ledger dates.
CALENDAR_LABELS_SQL = """
SELECT 'purchases' AS source, row_id, strftime(purchase_date, '%Y-%m-%d') AS iso,
       strftime(purchase_date, '%b %-d, %Y') AS short, strftime(purchase_date, '%A, %B %-d, %Y') AS long
FROM purchases
UNION ALL
SELECT 'shift_sales', row_id, strftime(shift_date, '%Y-%m-%d'), strftime(shift_date, '%b %-d, %Y'),
       strftime(shift_date, '%A, %B %-d, %Y')
FROM shift_sales
"""

# Reference SQL (DuckDB) for purchase amounts as text; values are rounded
# as decimals before formatting.
FORMAT_AMOUNTS_SQL = """
SELECT row_id,
       coalesce(format('{:,}', qty_purchased), '') AS qty_text,
       coalesce(format('{:,.2f}', round(unit_purchase_price, 2)), '') AS unit_cost_text,
       coalesce('(' || format('{:,.2f}', round(qty_purchased * unit_purchase_price, 2)) || ')', '') AS total_cost_text
FROM purchases
"""

# Reference SQL (DuckDB) for restore statements with the default prefix.
RESTORE_STATEMENTS_SQL = """
SELECT row_id, 'INSERT INTO purchases (purchase_date, purchaser_name, product_name, unit_purchase_price, '
  || 'unit_sale_price, qty_purchased, comments) VALUES ('
  || concat_ws(', ',
""" + ",\n".join(
    f"       CASE WHEN {v} IS NULL THEN 'NULL' ELSE '''' || replace(replace({v}, '\\', '\\\\'), '''', '\\''') || '''' END"
    for v in [
        "strftime(purchase_date, '%Y-%m-%d 00:00:00')",
        "purchaser_name",
        "product_name",
        "CAST(unit_purchase_price AS VARCHAR)",
        "CAST(unit_sale_price AS VARCHAR)",
        "CAST(qty_purchased AS VARCHAR)",
        "comments",
    ]
) + """
  ) || ');' AS statement
FROM purchases
"""


def low_stock_items(spark: SparkSession, tables_dir: str, low: int = ops.LOW_STOCK) -> DataFrame:
    """Reorder list: stock items that are low or out, with their latest purchase."""
    t = Tables(spark, tables_dir)
    return ops.low_stock_items(t.purchases, t.shift_sales, t.order_items, t.shop_orders, t.products, low)


# Reference SQL (DuckDB) for the reorder list, built on the stock SQL.
LOW_STOCK_ITEMS_SQL = f"""
WITH stock AS ({INVENTORY_SQL}), latest AS (
  SELECT lower(strip_accents(product_name)) AS k, arg_max(purchase_date, (purchase_date, row_id)) AS d,
         arg_max(purchaser_name, (purchase_date, row_id)) AS who
  FROM purchases WHERE purchase_date IS NOT NULL GROUP BY 1
), costs AS (
  SELECT lower(strip_accents(product_name)) AS k, max(unit_purchase_price) AS c FROM purchases GROUP BY 1
)
SELECT s.product_name, s.remaining, s.band, CAST(c.c AS DECIMAL(10,2)) AS unit_cost,
       l.d AS last_purchase_date, l.who AS last_purchaser
FROM stock s
LEFT JOIN latest l ON l.k = lower(strip_accents(s.product_name))
LEFT JOIN costs c ON c.k IS NOT DISTINCT FROM lower(strip_accents(s.product_name))
WHERE s.band IN ('low', 'out')
"""


def stock_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running stock of every purchased product by date."""
    t = Tables(spark, tables_dir)
    return ops.stock_timeline(t.purchases, t.shift_sales, t.order_items, t.shop_orders, t.products)


# Reference SQL (DuckDB) for the running stock.
STOCK_TIMELINE_SQL = """
WITH moves AS (
  SELECT lower(strip_accents(product_name)) AS k, purchase_date AS day, qty_purchased AS b, 0 AS s, 0 AS o FROM purchases
  UNION ALL
  SELECT lower(strip_accents(product_name)), shift_date, 0, qty_sold, 0 FROM shift_sales WHERE product_name IS NOT NULL
  UNION ALL
  SELECT lower(strip_accents(p.internal_name)), CAST(timezone('America/Los_Angeles', timezone('UTC', order_date)) AS DATE), 0, 0, i.quantity
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND lower(o.status) <> 'cancelled'
  JOIN products p ON lower(strip_accents(p.name)) = lower(strip_accents(i.product_name)) WHERE p.internal_name IS NOT NULL
), names AS (
  SELECT lower(strip_accents(product_name)) AS k, min(product_name) AS product_name FROM purchases GROUP BY 1
), days AS (
  SELECT n.product_name, day, coalesce(sum(b), 0) AS bought, coalesce(sum(s), 0) AS booth, coalesce(sum(o), 0) AS online
  FROM moves m JOIN names n ON m.k IS NOT DISTINCT FROM n.k GROUP BY 1, 2
)
SELECT product_name, day, CAST(bought AS BIGINT) AS bought, CAST(booth AS BIGINT) AS booth_sold,
       CAST(online AS BIGINT) AS online_sold,
       CAST(sum(bought - booth - online) OVER (PARTITION BY product_name ORDER BY day NULLS FIRST) AS BIGINT) AS balance
FROM days
"""


def sale_batch_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every sale's goods, oldest stock first."""
    t = Tables(spark, tables_dir)
    return allocation.sale_batch_costs(t.purchases, t.shift_sales, t.order_items, t.shop_orders, t.products)


def order_fulfilment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that the stock can fill, oldest order first."""
    t = Tables(spark, tables_dir)
    return allocation.order_fulfilment_plan(t.purchases, t.shift_sales, t.order_items, t.shop_orders, t.products)


# Reference SQL (DuckDB) for the cost of goods: every sale meets every
# purchase whose stretch of units overlaps its own.
SALE_BATCH_COSTS_SQL = """
WITH names AS (
  SELECT lower(strip_accents(product_name)) AS k, min(product_name) AS product_name
  FROM purchases WHERE product_name IS NOT NULL GROUP BY 1
), supply AS (
  SELECT lower(strip_accents(product_name)) AS k, qty_purchased AS q, coalesce(unit_purchase_price, 0) AS price,
         sum(qty_purchased) OVER (PARTITION BY lower(strip_accents(product_name))
           ORDER BY purchase_date NULLS FIRST, row_id ROWS UNBOUNDED PRECEDING) AS hi
  FROM purchases WHERE qty_purchased > 0 AND product_name IS NOT NULL
), sales AS (
  SELECT 'booth' AS source, row_id AS sale_id, lower(strip_accents(product_name)) AS k, qty_sold AS units, shift_date AS day
  FROM shift_sales WHERE qty_sold > 0
  UNION ALL
  SELECT 'online', i.id, lower(strip_accents(p.internal_name)), sum(i.quantity),
         CAST(timezone('America/Los_Angeles', timezone('UTC', o.order_date)) AS DATE)
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND lower(o.status) <> 'cancelled'
  JOIN products p ON lower(strip_accents(p.name)) = lower(strip_accents(i.product_name))
  WHERE i.quantity > 0 GROUP BY ALL
), queued AS (
  SELECT source, sale_id, n.product_name, k, units, sum(units) OVER (
    PARTITION BY k ORDER BY day NULLS FIRST, source, sale_id ROWS UNBOUNDED PRECEDING) AS hi
  FROM sales JOIN names n USING (k)
), taken AS (
  SELECT s.source, s.sale_id, s.product_name, s.units, b.price,
         CASE WHEN b.k IS NOT NULL THEN least(s.hi, b.hi) - greatest(s.hi - s.units, b.hi - b.q) END AS n
  FROM queued s LEFT JOIN supply b ON b.k = s.k AND b.hi > s.hi - s.units AND b.hi - b.q < s.hi
)
SELECT source, sale_id, product_name, CAST(units AS BIGINT) AS units,
       CAST(coalesce(sum(n * price), 0) AS DECIMAL(20,2)) AS cost, CAST(units - coalesce(sum(n), 0) AS BIGINT) AS uncosted_units
FROM taken GROUP BY source, sale_id, product_name, units
"""

# Reference SQL (DuckDB) for the packing plan, built on the stock SQL.
ORDER_FULFILMENT_PLAN_SQL = f"""
WITH stock AS (
  SELECT lower(strip_accents(product_name)) AS k, greatest(total_purchased - shift_sold, 0) AS stock
  FROM ({INVENTORY_SQL}) WHERE product_name IS NOT NULL
), needs AS (
  SELECT o.id, o.order_date, lower(strip_accents(p.internal_name)) AS k, sum(greatest(coalesce(i.quantity, 0), 0)) AS units
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND lower(o.status) <> 'cancelled'
  LEFT JOIN products p ON lower(strip_accents(p.name)) = lower(strip_accents(i.product_name))
  GROUP BY ALL
), queued AS (
  SELECT *, sum(units) OVER (PARTITION BY k ORDER BY order_date NULLS LAST, id ROWS UNBOUNDED PRECEDING) - units AS before
  FROM needs
), served AS (
  SELECT id, units, greatest(least(units, coalesce(stock, 0) - before), 0) AS got FROM queued LEFT JOIN stock USING (k)
)
SELECT id, CAST(sum(units) AS BIGINT) AS needed, CAST(sum(units - got) AS BIGINT) AS short, sum(units - got) = 0 AS ready
FROM served GROUP BY id
"""
