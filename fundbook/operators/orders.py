"""Online order reports: admin listing, detail by seller, totals check,
customer lookup, labels, split lineage and approximate seller statistics.

Lines are nested under their order only where the report shows an order
with its lines; the nesting aggregates per order id, whose groups are the
size of one order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundbook.functions.collation import name_key, shown_spelling, status_is
from fundbook.functions.money import sum_money, sum_units
from fundbook.functions.text import FORM_TRIM_CHARS, is_blank, strip_chars
from fundbook.operators.relational import number_rows, rank_within
from fundbook.operators.sellers import active_orders
from fundbook.sources.storage import materialize
from fundbook.sources.schemas import MONEY, MONEY_SUM


def _nested_lines(items: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Per order id: its lines as an array of structs sorted by line id,
    with the line count and summed units.

    ``fields`` are (output field, items column) pairs.  The line id leads
    each collected struct so that sorting the array sorts by it; it is
    dropped from the output structs.
    """
    payload = [F.col("id").alias("_line_id")] + [F.col(src).alias(out) for out, src in fields]
    nested = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*payload))).alias("_lines"),
        F.count(F.lit(1)).alias("line_count"),
        sum_units("quantity").alias("units"),
    )
    lines = F.transform(F.col("_lines"), lambda x: F.struct(*[x[out].alias(out) for out, _ in fields]))
    return nested.select("order_id", lines.alias("lines"), "line_count", "units")


def order_admin_listing(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Active orders newest first, with a paid/pending label, split
    eligibility and their lines nested.

    An order can be split when it is not paid and has more than one line
    or more than one unit.
    """
    nested = _nested_lines(
        items,
        [("item_id", "id"), ("product_name", "product_name"), ("quantity", "quantity"), ("subtotal", "subtotal")],
    )
    heads = active_orders(orders)
    joined = heads.join(nested, heads["id"] == nested["order_id"], "left")
    paid = status_is("status", "Paid")
    line_count = F.coalesce("line_count", F.lit(0)).cast("bigint")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    empty = F.array().cast("array<struct<item_id:bigint,product_name:string,quantity:int,subtotal:decimal(10,2)>>")
    listed = joined.select(
        "id",
        "order_date",
        "customer_name",
        "email",
        "address",
        "scout_name",
        "payment_mode",
        "total_amount",
        "status",
        "comments",
        F.when(paid, F.lit("Paid")).otherwise(F.lit("Pending")).alias("label"),
        line_count.alias("line_count"),
        units.alias("units"),
        (~F.coalesce(paid, F.lit(False)) & ((line_count > 1) | (units > 1))).alias("can_split"),
        F.coalesce(F.col("lines"), empty).alias("lines"),
    )
    numbered = number_rows(listed, [F.col("order_date").desc_nulls_last(), F.col("id").asc()])
    return numbered.select("position", *[c for c in listed.columns])


def recompute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order's total recomputed from its lines, flagged where the
    stored total differs (or is missing)."""
    sums = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        sum_money("subtotal").alias("line_total")
    )
    joined = orders.select("id", "total_amount").join(sums, orders["id"] == sums["order_id"], "left")
    line_total = F.coalesce(F.col("line_total"), F.lit(Decimal("0.00"))).cast(MONEY_SUM)
    return joined.select(
        "id",
        F.col("total_amount").alias("stored_total"),
        line_total.alias("line_total"),
        (F.col("total_amount").isNull() | (F.col("total_amount") != line_total)).alias("differs"),
    )


def seller_sales_detail(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line under its seller and order, in report order, with
    the effective unit price and group-start flags.

    Report order is seller (case and accents ignored, NULL first), order
    date newest first, order id, line id.  Lines meet their orders once; the
    flags come from the stored numbered rows, as the first position of each
    seller and of each order, so no window spans a whole seller.
    """
    heads = orders.select(
        F.col("id").alias("order_id_h"),
        "scout_name",
        "customer_name",
        "email",
        "address",
        "status",
        "payment_mode",
        "order_date",
        "comments",
    )
    lines = items.select(
        F.col("id").alias("item_id"), F.col("order_id").alias("_line_order"), "product_name", "quantity", "subtotal"
    )
    joined = lines.join(heads, lines["_line_order"] == heads["order_id_h"], "left")
    unit_price = F.when(
        F.col("quantity").isNotNull() & (F.col("quantity") != 0),
        F.round(F.col("subtotal") / F.col("quantity").cast("decimal(10,0)"), 2),
    ).cast("decimal(12,2)")
    detail = joined.select(
        "scout_name",
        F.col("order_id_h").alias("order_id"),
        "customer_name",
        "email",
        "address",
        "status",
        "payment_mode",
        "order_date",
        "comments",
        "item_id",
        "product_name",
        "quantity",
        "subtotal",
        unit_price.alias("unit_price"),
    )
    numbered = number_rows(
        detail,
        [
            name_key("scout_name").asc_nulls_first(),
            F.col("order_date").desc_nulls_last(),
            F.col("order_id").asc_nulls_first(),
            F.col("item_id").asc(),
        ],
    )
    first = F.min("position").alias("_first")
    per_spelling = numbered.groupBy("scout_name").agg(first)
    of_seller = per_spelling.groupBy(name_key("scout_name").alias("_s")).agg(F.min("_first").alias("_seller_first"))
    of_order = numbered.groupBy("order_id").agg(first).select(F.col("_first").alias("_order_first"))
    flagged = numbered.join(of_seller, numbered["position"] == of_seller["_seller_first"], "left").join(
        of_order, numbered["position"] == of_order["_order_first"], "left"
    )
    return flagged.select(
        "position",
        *detail.columns,
        F.col("_seller_first").isNotNull().alias("first_of_seller"),
        F.col("_order_first").isNotNull().alias("first_of_order"),
    )


def customer_order_lookup(checkouts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order history for every email entered at checkout.

    Lookup keys are the checkout emails trimmed of spaces, tabs and line
    breaks, blank ones dropped, one per distinct text.  A key matches
    orders of any status whose stored email equals it ignoring case and
    accents (stored white space counts).  Each match lists the order's
    lines and its rank among the key's orders, newest first.

    Only distinct spellings are compared ignoring case and accents; orders
    then join on the exact text.  The rank is computed without a window per
    email (see ``rank_within``), so one email with a great many orders does
    not stall a task, and lines are attached after it.
    """
    keys = (
        checkouts.select(strip_chars("email", FORM_TRIM_CHARS).alias("lookup_email"))
        .filter(~is_blank("lookup_email"))
        .distinct()
    )
    spellings = orders.select(F.col("email").alias("_spelling")).distinct()
    same = keys.join(spellings, name_key("lookup_email") == name_key("_spelling"))
    heads = orders.select("id", "email", "scout_name", "status", "order_date", "total_amount")
    matched = heads.join(same, heads["email"] == same["_spelling"]).drop("email", "_spelling")
    ranked = rank_within(
        matched, ["lookup_email"], [F.col("order_date").desc_nulls_last(), F.col("id").asc()], "rank_in_email"
    )
    nested = _nested_lines(
        items, [("product_name", "product_name"), ("quantity", "quantity"), ("subtotal", "subtotal")]
    )
    empty = F.array().cast("array<struct<product_name:string,quantity:int,subtotal:decimal(10,2)>>")
    return ranked.join(nested.select("order_id", "lines"), ranked["id"] == nested["order_id"], "left").select(
        "lookup_email",
        "id",
        "scout_name",
        "status",
        "order_date",
        "total_amount",
        F.coalesce(F.col("lines"), empty).alias("lines"),
        "rank_in_email",
    )


def order_labels(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Display labels: status in upper and lower case, status with payment
    mode, and ``<qty>x <product>`` labels of the order's lines."""
    label = F.concat(
        F.coalesce(F.col("quantity").cast("string"), F.lit("")), F.lit("x "), F.coalesce("product_name", F.lit(""))
    )
    per_order = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").alias("i"), label.alias("l")))).alias("_labels")
    )
    joined = orders.select("id", "status", "payment_mode").join(
        per_order, orders["id"] == per_order["order_id"], "left"
    )
    status = F.coalesce("status", F.lit(""))
    return joined.select(
        "id",
        F.upper(status).alias("status_upper"),
        F.lower(status).alias("status_lower"),
        F.concat(status, F.lit(" ("), F.coalesce("payment_mode", F.lit("")), F.lit(")")).alias("status_payment"),
        F.coalesce(F.transform("_labels", lambda x: x["l"]), F.array().cast("array<string>")).alias("line_labels"),
    )


def product_qty_by_status(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per order status and product display name over every line,
    Cancelled and NULL statuses included (lines without an order have
    status NULL).  Summed per exact spelling first, then with case and
    accents ignored."""
    lines = lines_with_orders(items.select("id", "order_id", "product_name", "quantity"), orders.select("id", "status"))
    exact = lines.groupBy("status", "product_name").agg(sum_units("quantity").alias("_qty"))
    return exact.groupBy(name_key("status").alias("_s"), name_key("product_name").alias("_p")).agg(
        shown_spelling("status").alias("status"),
        shown_spelling("product_name").alias("product_name"),
        sum_units("_qty").alias("total_qty"),
    ).drop("_s", "_p")


def unmatched_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of active orders whose display name matches no catalog name,
    with totals per name.  Payouts and stock silently leave these out."""
    heads = active_orders(orders).select(F.col("id").alias("_oid"), status_is("status", "Paid").alias("paid"))
    lines = items.select("order_id", "product_name", "quantity", "subtotal")
    exact = (
        lines.join(heads, lines["order_id"] == heads["_oid"], "inner")
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            sum_units("quantity").alias("_units"),
            sum_money("subtotal").alias("_sales"),
            sum_money(F.when(F.col("paid"), F.col("subtotal"))).alias("_paid"),
        )
    )
    names = products.select(name_key("name").alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    unmatched = exact.join(names, name_key(exact["product_name"]) == names["_name"], "left_anti")
    return unmatched.groupBy(name_key("product_name").alias("_k")).agg(
        shown_spelling("product_name").alias("product_name"),
        F.sum("_lines").cast("bigint").alias("lines"),
        sum_units("_units").alias("units"),
        sum_money("_sales").alias("sales"),
        sum_money("_paid").alias("paid_sales"),
    ).drop("_k")


# Comment that marks an order split off another: "Split from Order #<id>. "
SPLIT_COMMENT_PATTERN = r"^Split from Order #([0-9]+)\. "


def split_parent(orders: DataFrame) -> DataFrame:
    """Child-to-parent edges of split orders: (id, parent_id) for every
    order whose comment names an existing order."""
    digits = F.regexp_extract(F.col("comments"), SPLIT_COMMENT_PATTERN, 1)
    children = orders.select("id", F.when(digits != "", digits.try_cast("bigint")).alias("parent_id")).filter(
        F.col("parent_id").isNotNull()
    )
    ids = orders.select(F.col("id").alias("_pid"))
    return children.join(ids, children["parent_id"] == ids["_pid"], "left_semi")


def split_order_lineage(orders: DataFrame) -> DataFrame:
    """Trace split orders to the original order and total each family.

    Roots are found by pointer doubling: each round replaces an order's
    current ancestor by that ancestor's ancestor and adds the distances, so
    a chain of length ``d`` is resolved in about ``log2(d)`` rounds.  Each
    round joins the split orders only (a few percent of all orders) and is
    stored, so the plan does not grow with the rounds.  An order that
    never reaches a root lies on or leads into a parent cycle; once its
    distance exceeds the number of split orders, which no real chain can,
    the search stops and it gets NULL root, depth and family total.
    """
    edges = materialize(split_parent(orders), "split_edges")
    n_edges = edges.count()
    children = edges.select(F.col("id").alias("_c"))
    state = edges.join(children, edges["parent_id"] == children["_c"], "left").select(
        "id", F.col("parent_id").alias("anc"), F.lit(1).cast("bigint").alias("dist"), F.col("_c").isNull().alias("done")
    )
    state = materialize(state, "split_roots")
    pending = ~F.col("done") & (F.col("dist") <= n_edges)
    while state.filter(pending).limit(1).count() > 0:
        nxt = state.select(
            F.col("id").alias("_a"), F.col("anc").alias("_anc2"), F.col("dist").alias("_d2"), F.col("done").alias("_done2")
        )
        stepped = state.join(nxt, (state["anc"] == nxt["_a"]) & ~state["done"], "left")
        state = stepped.select(
            "id",
            F.coalesce("_anc2", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("_d2", F.lit(0))).alias("dist"),
            F.when(F.col("_a").isNull(), F.col("done")).otherwise(F.col("_done2")).alias("done"),
        )
        state = materialize(state, "split_roots")
    resolved = state.select(
        "id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
    roots = (
        edges.select(F.col("parent_id").alias("id"))
        .join(children, F.col("id") == children["_c"], "left_anti")
        .distinct()
        .select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"))
    )
    members = resolved.unionByName(roots)
    totals = orders.select(F.col("id").alias("_tid"), "total_amount")
    family = (
        members.filter(F.col("root_id").isNotNull())
        .join(totals, F.col("id") == totals["_tid"], "left")
        .groupBy(F.col("root_id").alias("_root"))
        .agg(sum_money("total_amount").alias("family_total"))
    )
    return members.join(family, members["root_id"] == family["_root"], "left").select(
        "id", "root_id", "depth", F.col("family_total").cast(MONEY_SUM).alias("family_total")
    )


def _seller_spelling_groups(df: DataFrame) -> DataFrame:
    return df.groupBy(name_key("scout_name").alias("_seller"))


def approx_distinct_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buyer emails per seller over active orders.

    A buyer is the email trimmed and lower-cased; blank emails are not
    counted.  Mergeable HLL sketches are built per exact seller spelling
    with map-side combining, then unioned per seller.  Small counts are
    exact (the sketch keeps a list of hashes until it fills up).
    """
    buyer = F.lower(strip_chars("email", FORM_TRIM_CHARS))
    active = active_orders(orders).select("scout_name", F.when(buyer != "", buyer).alias("_buyer"))
    exact = active.groupBy("scout_name").agg(F.hll_sketch_agg("_buyer", lg_config_k).alias("_sk"))
    return _seller_spelling_groups(exact).agg(
        shown_spelling("scout_name").alias("scout_name"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("buyers_estimate"),
    ).drop("_seller")


def approx_order_value_quantiles(orders: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of order totals per seller.

    Totals are summarised as KLL sketches over cents, built per exact
    seller spelling and merged per seller; the quantiles returned are
    totals of actual orders.  A group of up to ``k`` orders is exact.
    """
    active = active_orders(orders).filter(F.col("total_amount").isNotNull())
    exact = active.groupBy("scout_name").agg(
        F.expr(f"kll_sketch_agg_bigint(CAST(total_amount * 100 AS BIGINT), {int(k)})").alias("_sk"),
        F.count(F.lit(1)).alias("_n"),
    )
    merged = _seller_spelling_groups(exact).agg(
        shown_spelling("scout_name").alias("scout_name"),
        F.sum("_n").cast("bigint").alias("order_count"),
        F.expr(f"kll_merge_agg_bigint(_sk, {int(k)})").alias("_sk"),
    )

    def quantile(q: float) -> Column:
        value = F.expr(f"kll_sketch_get_quantile_bigint(_sk, {q})")
        return (value.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)

    return merged.select("scout_name", "order_count", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def lines_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with its order header: the line's columns, the
    order's columns other than ``id``, and ``has_order``.  Lines whose
    order_id names no order keep NULL header fields."""
    heads = orders.withColumnRenamed("id", "_header_id")
    joined = items.join(heads, items["order_id"] == heads["_header_id"], "left")
    return joined.withColumn("has_order", F.col("_header_id").isNotNull()).drop("_header_id")


def unpaid_balances(orders: DataFrame) -> DataFrame:
    """Collection list: per seller and buyer, the unpaid active orders with
    their count, sum, earliest date and ids.  A buyer is the order's e-mail
    address, or the customer's name without one, trimmed and in lower case."""
    unpaid = active_orders(orders).filter(~status_is("status", "Paid"))
    cleaned = lambda c: F.nullif(F.lower(strip_chars(c, FORM_TRIM_CHARS)), F.lit(""))
    spellings = unpaid.select(F.col("scout_name").alias("_spelling"), name_key("scout_name").alias("_k")).distinct()
    shown = spellings.groupBy("_k").agg(shown_spelling("_spelling").alias("scout_name"))
    sellers = spellings.join(shown, spellings["_k"].eqNullSafe(shown["_k"])).select("_spelling", "scout_name")
    rows = unpaid.withColumnRenamed("scout_name", "_seller")
    return (
        rows.join(sellers, rows["_seller"].eqNullSafe(sellers["_spelling"]))
        .groupBy("scout_name", F.coalesce(cleaned("email"), cleaned("customer_name")).alias("buyer"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            sum_money("total_amount").alias("amount_due"),
            F.min("order_date").alias("oldest_order"),
            F.sort_array(F.collect_list("id")).alias("order_ids"),
        )
    )
