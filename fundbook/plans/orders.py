"""Order jobs: admin listing, seller detail, totals check, customer
lookup, labels, lineage, key checks and display columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundbook.operators import baskets, display, orders as ops, quality
from fundbook.sources.tables import Tables

# Default payment link parts: the payment page, the note text put before
# the seller's name (already URL-encoded) and the payee handle.  Shops pass
# their own.
PAYMENT_BASE_URL = "https://pay.example.com/pay"
PAYMENT_NOTE_PREFIX = "Fundraiser%20order%20for%20"
PAYMENT_RECIPIENT = "shop"


def order_admin_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active orders newest first with label, split eligibility and lines."""
    t = Tables(spark, tables_dir)
    return ops.order_admin_listing(t.shop_orders, t.order_items)


def recompute_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's total from its lines, flagged where it differs."""
    t = Tables(spark, tables_dir)
    return ops.recompute_order_totals(t.shop_orders, t.order_items)


def seller_sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line under its seller and order, in report order."""
    t = Tables(spark, tables_dir)
    return ops.seller_sales_detail(t.order_items, t.shop_orders)


def customer_order_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history for every email entered at checkout."""
    t = Tables(spark, tables_dir)
    return ops.customer_order_lookup(t.checkouts, t.shop_orders, t.order_items)


def order_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and line labels for every order."""
    t = Tables(spark, tables_dir)
    return ops.order_labels(t.shop_orders, t.order_items)


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of active orders that match no catalog name, per name."""
    t = Tables(spark, tables_dir)
    return ops.unmatched_order_lines(t.order_items, t.shop_orders, t.products)


def split_order_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split orders traced to their original order, with family totals."""
    return ops.split_order_lineage(Tables(spark, tables_dir).shop_orders)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the declared keys would reject."""
    t = Tables(spark, tables_dir)
    return quality.key_violations(t.shop_orders, t.order_items, t.products)


def localize_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order timestamps as Pacific local date and time text."""
    return display.localize_order_dates(Tables(spark, tables_dir).shop_orders)


def escape_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-entered order text, HTML-escaped."""
    return display.escape_text_columns(Tables(spark, tables_dir).shop_orders)


def payment_links(
    spark: SparkSession,
    tables_dir: str,
    base_url: str = PAYMENT_BASE_URL,
    note_prefix: str = PAYMENT_NOTE_PREFIX,
    recipient: str = PAYMENT_RECIPIENT,
) -> DataFrame:
    """Payment link for every order to be paid by Venmo."""
    return display.payment_links(Tables(spark, tables_dir).shop_orders, base_url, note_prefix, recipient)


# Reference SQL (DuckDB) for recomputed order totals.
RECOMPUTE_ORDER_TOTALS_SQL = """
WITH sums AS (
  SELECT order_id, sum(coalesce(subtotal, 0)) AS s FROM order_items
  WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.id, o.total_amount AS stored_total,
       CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS line_total,
       (o.total_amount IS NULL OR o.total_amount <> coalesce(s.s, 0)) AS differs
FROM shop_orders o LEFT JOIN sums s ON s.order_id = o.id
"""

# Reference SQL (DuckDB) for key violations.
KEY_VIOLATIONS_SQL = """
WITH ids AS (
  SELECT 'shop_orders' AS table_name, id FROM shop_orders
  UNION ALL SELECT 'order_items', id FROM order_items
  UNION ALL SELECT 'products', id FROM products
), counted AS (
  SELECT table_name, id, CAST(count(*) AS BIGINT) AS occurrences FROM ids GROUP BY table_name, id
)
SELECT table_name, 'repeated_id' AS kind, id, occurrences FROM counted WHERE id IS NOT NULL AND occurrences > 1
UNION ALL
SELECT table_name, 'null_id', id, occurrences FROM counted WHERE id IS NULL
UNION ALL
SELECT 'order_items', 'orphan_line', i.id, CAST(1 AS BIGINT) FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
"""

# Reference SQL (DuckDB) for HTML-escaped order text.
ESCAPE_TEXT_SQL = """
SELECT id,
""" + ",\n".join(
    f"  replace(replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#039;') AS {c}"
    for c in ["customer_name", "email", "scout_name", "address", "comments"]
) + """
FROM shop_orders
"""

# Reference SQL (DuckDB) for seller keys.
SELLER_KEYS_SQL = """
SELECT DISTINCT scout_name, md5(scout_name) AS seller_key FROM shop_orders WHERE scout_name IS NOT NULL
"""


# Reference SQL (DuckDB) for lines whose display name matches no catalog name.
UNMATCHED_ORDER_LINES_SQL = """
WITH lines AS (
  SELECT i.product_name, coalesce(i.quantity, 0) AS q, coalesce(i.subtotal, 0) AS s, lower(o.status) = 'paid' AS paid
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id
  WHERE o.status IS NOT NULL AND lower(o.status) <> 'cancelled'
    AND NOT EXISTS (SELECT 1 FROM products p
                    WHERE lower(strip_accents(p.name)) = lower(strip_accents(i.product_name)))
)
SELECT min(product_name) AS product_name, CAST(count(*) AS BIGINT) AS lines, CAST(sum(q) AS BIGINT) AS units,
       CAST(sum(s) AS DECIMAL(20,2)) AS sales, CAST(sum(CASE WHEN paid THEN s ELSE 0 END) AS DECIMAL(20,2)) AS paid_sales
FROM lines GROUP BY lower(strip_accents(product_name))
"""

# Reference SQL (DuckDB) for display labels of orders.
ORDER_LABELS_SQL = """
WITH labels AS (
  SELECT order_id, list(coalesce(CAST(quantity AS VARCHAR), '') || 'x ' || coalesce(product_name, '') ORDER BY id) AS l
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.id, upper(coalesce(o.status, '')) AS status_upper, lower(coalesce(o.status, '')) AS status_lower,
       coalesce(o.status, '') || ' (' || coalesce(o.payment_mode, '') || ')' AS status_payment,
       coalesce(l.l, []::VARCHAR[]) AS line_labels
FROM shop_orders o LEFT JOIN labels l ON l.order_id = o.id
"""

# Reference SQL (DuckDB) for split-order families, by walking parents.
SPLIT_ORDER_LINEAGE_SQL = """
WITH RECURSIVE edges AS (
  SELECT o.id, p.id AS parent_id
  FROM shop_orders o
  JOIN shop_orders p ON p.id = TRY_CAST(regexp_extract(o.comments, '^Split from Order #([0-9]+)\\. ', 1) AS BIGINT)
), walk(id, anc, depth) AS (
  SELECT id, parent_id, 1 FROM edges
  UNION ALL
  SELECT w.id, e.parent_id, w.depth + 1 FROM walk w JOIN edges e ON e.id = w.anc
  WHERE w.depth <= (SELECT count(*) FROM edges)
), roots AS (
  SELECT w.id, w.anc AS root_id, w.depth FROM walk w
  WHERE w.anc NOT IN (SELECT id FROM edges)
), members AS (
  SELECT e.id, r.root_id, r.depth FROM edges e LEFT JOIN roots r ON r.id = e.id
  UNION
  SELECT DISTINCT parent_id, parent_id, 0 FROM edges WHERE parent_id NOT IN (SELECT id FROM edges)
), family AS (
  SELECT m.root_id, sum(coalesce(o.total_amount, 0)) AS t
  FROM members m JOIN shop_orders o ON o.id = m.id WHERE m.root_id IS NOT NULL GROUP BY m.root_id
)
SELECT m.id, m.root_id, CAST(m.depth AS INTEGER) AS depth, CAST(f.t AS DECIMAL(20,2)) AS family_total
FROM members m LEFT JOIN family f ON f.root_id = m.root_id
"""

# Reference SQL (DuckDB) for Pacific local date and time text.
LOCALIZE_ORDER_DATES_SQL = """
SELECT id,
       coalesce(strftime(timezone('America/Los_Angeles', timezone('UTC', order_date)), '%b %-d, %Y %-I:%M %p'), '') AS local_datetime,
       coalesce(strftime(timezone('America/Los_Angeles', timezone('UTC', order_date)), '%b %-d, %Y'), '') AS local_date
FROM shop_orders
"""

# Reference SQL (DuckDB) for payment links with the default parameters.
PAYMENT_LINKS_SQL = f"""
SELECT id, '{PAYMENT_BASE_URL}?amount=' || coalesce(CAST(total_amount AS VARCHAR), '')
       || '&note={PAYMENT_NOTE_PREFIX}' || coalesce(url_encode(scout_name), '')
       || '&recipients={PAYMENT_RECIPIENT}' AS url
FROM shop_orders WHERE payment_mode = 'Venmo'
"""

# Reference SQL (DuckDB) for the sales detail in report order.  The unit
# price is rounded in integer cents, half away from zero.
SELLER_SALES_DETAIL_SQL = """
WITH d AS (
  SELECT o.scout_name, o.id AS order_id, o.customer_name, o.email, o.address, o.status, o.payment_mode,
         o.order_date, o.comments, i.id AS item_id, i.product_name, i.quantity, i.subtotal,
         CASE WHEN i.quantity IS NULL OR i.quantity = 0 OR i.subtotal IS NULL THEN NULL ELSE
           CAST(sign(CAST(i.subtotal * 100 AS HUGEINT) * sign(i.quantity))
                * ((2 * abs(CAST(i.subtotal * 100 AS HUGEINT)) + abs(i.quantity)) // (2 * abs(i.quantity))) / 100
                AS DECIMAL(12,2)) END AS unit_price
  FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.id
), p AS (
  SELECT *, row_number() OVER (ORDER BY lower(strip_accents(scout_name)) ASC NULLS FIRST, order_date DESC NULLS LAST,
                                        order_id ASC NULLS FIRST, item_id) AS position
  FROM d
)
SELECT CAST(position AS BIGINT) AS position, scout_name, order_id, customer_name, email, address, status, payment_mode,
       order_date, comments, item_id, product_name, quantity, subtotal, unit_price,
       position = min(position) OVER (PARTITION BY lower(strip_accents(scout_name))) AS first_of_seller,
       position = min(position) OVER (PARTITION BY lower(strip_accents(scout_name)), order_id) AS first_of_order
FROM p
"""

# Reference SQL (DuckDB) for the customer order lookup (lines nested).
CUSTOMER_ORDER_LOOKUP_SQL = """
WITH keys AS (
  SELECT DISTINCT trim(email, ' ' || chr(9) || chr(10) || chr(13)) AS lookup_email FROM checkouts
  WHERE coalesce(trim(email, ' ' || chr(9) || chr(10) || chr(13)), '') <> ''
), lines AS (
  SELECT order_id, list({'product_name': product_name, 'quantity': quantity, 'subtotal': subtotal} ORDER BY id) AS lines
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT k.lookup_email, o.id, o.scout_name, o.status, o.order_date, o.total_amount, coalesce(l.lines, []) AS lines,
       CAST(row_number() OVER (PARTITION BY k.lookup_email ORDER BY o.order_date DESC NULLS LAST, o.id) AS BIGINT) AS rank_in_email
FROM keys k JOIN shop_orders o ON lower(strip_accents(o.email)) = lower(strip_accents(k.lookup_email))
LEFT JOIN lines l ON l.order_id = o.id
"""

# Reference SQL (DuckDB) for the admin order listing (lines nested).
ORDER_ADMIN_LISTING_SQL = """
WITH lines AS (
  SELECT order_id, count(*) AS n, sum(coalesce(quantity, 0)) AS u,
         list({'item_id': id, 'product_name': product_name, 'quantity': quantity, 'subtotal': subtotal} ORDER BY id) AS lines
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
), a AS (
  SELECT o.*, CASE WHEN lower(o.status) = 'paid' THEN 'Paid' ELSE 'Pending' END AS label,
         CAST(coalesce(l.n, 0) AS BIGINT) AS line_count, CAST(coalesce(l.u, 0) AS BIGINT) AS units,
         coalesce(l.lines, []) AS lines
  FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id
  WHERE o.status IS NOT NULL AND lower(o.status) <> 'cancelled'
)
SELECT CAST(row_number() OVER (ORDER BY order_date DESC NULLS LAST, id) AS BIGINT) AS position,
       id, order_date, customer_name, email, address, scout_name, payment_mode, total_amount, status, comments,
       label, line_count, units, lower(status) <> 'paid' AND (line_count > 1 OR units > 1) AS can_split, lines
FROM a
"""


def unpaid_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which buyers still owe each seller money, and for which orders."""
    return ops.unpaid_balances(Tables(spark, tables_dir).shop_orders)


# Reference SQL (DuckDB) for the collection list.
_TRIMMED = "nullif(lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))), '')"
UNPAID_BALANCES_SQL = f"""
WITH unpaid AS (
  SELECT *, lower(strip_accents(scout_name)) AS k,
         coalesce({_TRIMMED.format(c="email")}, {_TRIMMED.format(c="customer_name")}) AS buyer
  FROM shop_orders WHERE lower(status) NOT IN ('paid', 'cancelled')
), named AS (SELECT *, min(scout_name) OVER (PARTITION BY k) AS shown FROM unpaid)
SELECT shown AS scout_name, buyer, count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS amount_due,
       min(order_date) AS oldest_order, list(id ORDER BY id) AS order_ids
FROM named GROUP BY shown, buyer
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that buyers order together, with their lift."""
    t = Tables(spark, tables_dir)
    return baskets.products_bought_together(t.order_items, t.shop_orders)


# Reference SQL (DuckDB) for product pairs, built on the split-order SQL.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH families AS ({SPLIT_ORDER_LINEAGE_SQL}), lines AS (
  SELECT coalesce(f.root_id, o.id) AS basket, i.product_name, lower(strip_accents(i.product_name)) AS k
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND lower(o.status) <> 'cancelled'
  LEFT JOIN families f ON f.id = o.id
  WHERE i.product_name IS NOT NULL
), names AS (SELECT k, min(product_name) AS product FROM lines GROUP BY k),
held AS (SELECT DISTINCT basket, product FROM lines JOIN names USING (k)),
single AS (SELECT product, count(*) AS n FROM held GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together, any_value(sa.n) AS baskets_a, any_value(sb.n) AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT basket) FROM held) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product < b.product
JOIN single sa ON sa.product = a.product JOIN single sb ON sb.product = b.product
GROUP BY 1, 2
"""
