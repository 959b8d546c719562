"""Cart jobs: current contents, totals, priced lines, page replies,
latest checkout details and checkout validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.operators import carts as ops, display, quality
from fundbook.sources.storage import run_dir, write_table, write_tables
from fundbook.sources.tables import Tables


def cart_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of every cart, folded from the event log."""
    return ops.cart_state(Tables(spark, tables_dir).cart_events)


def cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cart: units, lines and grand total at catalog prices."""
    t = Tables(spark, tables_dir)
    return ops.cart_totals(ops.cart_state(t.cart_events), t.products)


def priced_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart lines priced with the current catalog."""
    t = Tables(spark, tables_dir)
    return ops.priced_cart_lines(ops.cart_state(t.cart_events), t.products)


def cart_update_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reply to every cart-page update or removal.  Writes the replies
    as a table (``replies``) and as JSON lines with keys status,
    grand_total, new_subtotal and cart_empty (``json``), and returns them
    with their cart, seq and product."""
    t = Tables(spark, tables_dir)
    folder = out_dir or run_dir(spark, "cart_replies")
    replies = write_table(ops.cart_update_replies(t.cart_events, t.products), f"{folder}/replies")
    replies.select("status", "grand_total", "new_subtotal", "cart_empty").write.json(f"{folder}/json")
    return replies


def latest_checkout_per_cart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current checkout details per cart: the last submission wins."""
    return ops.latest_checkout_per_cart(Tables(spark, tables_dir).checkouts)


def normalize_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout text cleaned as the shop does before use."""
    return display.normalize_entries(Tables(spark, tables_dir).checkouts)


def validate_checkouts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every checkout form; writes valid forms and a quarantine of
    rejected ones with their reasons, and returns the verdict per form."""
    checkouts = Tables(spark, tables_dir).checkouts
    checked = checkouts.withColumn("reasons", quality.checkout_reasons(checkouts))
    written = write_tables(
        {
            "valid": checked.filter(F.size("reasons") == 0).drop("reasons"),
            "quarantine": checked.filter(F.size("reasons") > 0),
        },
        out_dir or run_dir(spark, "checkouts_checked"),
    )
    valid = written["valid"].select("cart_id", "seq", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    rejected = written["quarantine"].select("cart_id", "seq", F.lit(False).alias("valid"), "reasons")
    return valid.unionByName(rejected)


# Reference SQL (DuckDB) for the current cart lines: last clear per cart,
# last set/remove per line after it, and the set value plus later adds.
CART_STATE_SQL = """
WITH ev AS (
  SELECT DISTINCT cart_id, seq, action, product_id, coalesce(quantity, 0) AS q FROM cart_events
), ops AS (
  SELECT cart_id, seq, product_id,
         CASE
           WHEN action = 'clear' THEN 'clear'
           WHEN product_id IS NULL THEN NULL
           WHEN action = 'add' THEN 'add'
           WHEN action = 'add_checked' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'add' END
           WHEN action = 'set' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'set' ELSE 'remove' END
           WHEN action = 'set_checked' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'set' WHEN q <= 0 THEN 'remove' END
           WHEN action = 'set_clamped' THEN CASE WHEN q <= 0 THEN 'remove' ELSE 'set' END
           WHEN action = 'remove' THEN 'remove'
         END AS op,
         CASE WHEN action = 'set_clamped' THEN least(q, 99) ELSE q END AS qty
  FROM ev
), clears AS (
  SELECT cart_id, max(seq) AS clear_seq FROM ops WHERE op = 'clear' GROUP BY cart_id
), live AS (
  SELECT o.* FROM ops o LEFT JOIN clears c USING (cart_id)
  WHERE o.op IN ('add', 'set', 'remove') AND (c.clear_seq IS NULL OR o.seq > c.clear_seq)
), resets AS (
  SELECT cart_id, product_id, max(seq) AS reset_seq FROM live WHERE op IN ('set', 'remove') GROUP BY ALL
)
SELECT l.cart_id, l.product_id, CAST(sum(CASE WHEN l.op IN ('add', 'set') THEN l.qty ELSE 0 END) AS BIGINT) AS quantity
FROM live l LEFT JOIN resets r USING (cart_id, product_id)
WHERE r.reset_seq IS NULL OR l.seq >= r.reset_seq
GROUP BY l.cart_id, l.product_id
HAVING count(CASE WHEN l.op IN ('add', 'set') THEN 1 END) > 0
"""

# Reference SQL (DuckDB) for the latest checkout per cart.
LATEST_CHECKOUT_SQL = """
SELECT cart_id, seq, name, email, address, scout_name, payment, comments
FROM (SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY seq DESC) AS r FROM checkouts)
WHERE r = 1
"""

_PRICED_LINES_SQL = "WITH lines AS (" + CART_STATE_SQL + ")"

# Reference SQL (DuckDB) for units held in carts per product.
LIVE_CART_DEMAND_SQL = _PRICED_LINES_SQL + """
SELECT product_id, count(*) AS carts, CAST(sum(quantity) AS BIGINT) AS units FROM lines WHERE quantity > 0 GROUP BY product_id
"""

# Reference SQL (DuckDB) for per-cart totals.
CART_TOTALS_SQL = _PRICED_LINES_SQL + """
SELECT l.cart_id, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS line_count,
       CAST(coalesce(sum(coalesce(p.price, 0) * l.quantity), 0) AS DECIMAL(20,2)) AS grand_total
FROM lines l LEFT JOIN products p ON p.id = l.product_id
GROUP BY l.cart_id
"""

# Reference SQL (DuckDB) for priced cart lines.
PRICED_CART_LINES_SQL = _PRICED_LINES_SQL + """
SELECT l.cart_id, l.product_id, p.name, p.price, l.quantity, CAST(p.price * l.quantity AS DECIMAL(20,2)) AS subtotal
FROM lines l JOIN products p ON p.id = l.product_id
"""

# Reference SQL (DuckDB) for cleaned checkout text.
NORMALIZE_ENTRIES_SQL = """
SELECT cart_id, seq,
""" + ",\n".join(
    f"  coalesce(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)), '') AS {c}"
    for c in ["name", "email", "address", "scout_name", "payment", "comments"]
) + """
FROM checkouts
"""

# Reference SQL (DuckDB) for checkout validation.
VALIDATE_CHECKOUTS_SQL = """
WITH t AS (
  SELECT cart_id, seq,
""" + ",\n".join(
    f"    trim({c}, ' ' || chr(9) || chr(10) || chr(13)) AS {c}"
    for c in ["name", "email", "address", "scout_name", "payment", "comments"]
) + """
  FROM checkouts
), r AS (
  SELECT cart_id, seq, list_sort(list_filter([
    CASE WHEN coalesce(name, '') = '' THEN 'missing_name' END,
    CASE WHEN coalesce(address, '') = '' THEN 'missing_address' END,
    CASE WHEN coalesce(scout_name, '') = '' THEN 'missing_seller' END,
    CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'bad_email' END,
    CASE WHEN payment IS NULL OR payment NOT IN ('Venmo', 'Cash') THEN 'bad_payment' END,
    CASE WHEN length(name) > 255 OR length(email) > 255 OR length(address) > 255 OR length(scout_name) > 255
           OR length(comments) > 255 OR length(payment) > 50 THEN 'too_long' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM t
)
SELECT cart_id, seq, len(reasons) = 0 AS valid, reasons FROM r
"""

# Reference SQL (DuckDB) for the cart-page replies: for each reply the cart
# fold is recomputed over the cart's events up to that reply (quadratic in
# a cart's events, which is fine for a check).
CART_UPDATE_REPLIES_SQL = """
WITH ev AS (
  SELECT DISTINCT cart_id, seq, action, product_id, coalesce(quantity, 0) AS q FROM cart_events
), ops AS (
  SELECT cart_id, seq, product_id,
         CASE
           WHEN action = 'clear' THEN 'clear'
           WHEN product_id IS NULL THEN NULL
           WHEN action = 'add' THEN 'add'
           WHEN action = 'add_checked' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'add' END
           WHEN action = 'set' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'set' ELSE 'remove' END
           WHEN action = 'set_checked' THEN CASE WHEN q BETWEEN 1 AND 99 THEN 'set' WHEN q <= 0 THEN 'remove' END
           WHEN action = 'set_clamped' THEN CASE WHEN q <= 0 THEN 'remove' ELSE 'set' END
           WHEN action = 'remove' THEN 'remove'
         END AS op,
         CASE WHEN action = 'set_clamped' THEN least(q, 99) ELSE q END AS qty
  FROM ev
), replies AS (
  SELECT cart_id, seq, product_id FROM ev WHERE action IN ('set', 'remove')
), scoped AS (
  SELECT r.cart_id, r.seq AS rseq, o.seq, o.product_id, o.op, o.qty
  FROM replies r JOIN ops o ON o.cart_id = r.cart_id AND o.seq <= r.seq
  WHERE o.op IS NOT NULL
), clears AS (
  SELECT cart_id, rseq, max(seq) AS cs FROM scoped WHERE op = 'clear' GROUP BY ALL
), live AS (
  SELECT s.* FROM scoped s LEFT JOIN clears c USING (cart_id, rseq)
  WHERE s.op IN ('add', 'set', 'remove') AND (c.cs IS NULL OR s.seq > c.cs)
), resets AS (
  SELECT cart_id, rseq, product_id, max(seq) AS rs FROM live WHERE op IN ('set', 'remove') GROUP BY ALL
), lines AS (
  SELECT l.cart_id, l.rseq, l.product_id, sum(CASE WHEN l.op IN ('add', 'set') THEN l.qty ELSE 0 END) AS quantity
  FROM live l LEFT JOIN resets r USING (cart_id, rseq, product_id)
  WHERE r.rs IS NULL OR l.seq >= r.rs
  GROUP BY ALL
  HAVING count(CASE WHEN l.op IN ('add', 'set') THEN 1 END) > 0
), priced AS (
  SELECT l.*, coalesce(p.price, 0) * l.quantity AS value FROM lines l LEFT JOIN products p ON p.id = l.product_id
), totals AS (
  SELECT cart_id, rseq, sum(value) AS total, count(*) AS n FROM priced GROUP BY ALL
)
SELECT r.cart_id, r.seq, r.product_id, 'success' AS status,
       format('{:,.2f}', round(coalesce(t.total, 0), 2)) AS grand_total,
       format('{:,.2f}', round(coalesce(pl.value, 0), 2)) AS new_subtotal,
       coalesce(t.n, 0) = 0 AS cart_empty
FROM replies r
LEFT JOIN totals t ON t.cart_id = r.cart_id AND t.rseq = r.seq
LEFT JOIN priced pl ON pl.cart_id = r.cart_id AND pl.rseq = r.seq AND pl.product_id = r.product_id
"""


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts with lines but no checkout, with their value and idle time."""
    t = Tables(spark, tables_dir)
    return ops.abandoned_carts(t.cart_events, t.checkouts, t.products)


# Reference SQL (DuckDB) for abandoned carts.
ABANDONED_CARTS_SQL = f"""
WITH totals AS ({CART_TOTALS_SQL}), last_seen AS (
  SELECT cart_id, max(ts) AS last_event FROM cart_events GROUP BY cart_id
), log_end AS (
  SELECT max(ts) AS e FROM cart_events
)
SELECT t.cart_id, t.units, t.line_count, t.grand_total, l.last_event,
       CAST((epoch_us(e.e) - epoch_us(l.last_event)) // 60000000 AS BIGINT) AS idle_minutes
FROM totals t JOIN last_seen l USING (cart_id), log_end e
WHERE t.cart_id NOT IN (SELECT cart_id FROM checkouts)
"""
