"""Streaming jobs: fed in several files over two runs (stop, then restart
from the checkpoint), they must equal the batch results."""

from __future__ import annotations

import random
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from fundbook.operators import sellers
from fundbook.streaming import jobs
from tests import example
from tests.test_carts import random_events, sequential_fold


def _append_in_chunks(df, path, chunks, order_col):
    bounds = [r[0] for r in df.select(F.percentile_approx(order_col, [i / chunks for i in range(1, chunks)], 10000)).collect()][0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col(order_col) > lo)
        if hi is not None:
            part = part.filter(F.col(order_col) <= hi)
        part.coalesce(1).write.mode("append").parquet(path)


def test_carts_don_t_depend_on_the_order_of_events(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 3)
    events = random_events(12, 400)
    expected, _ = sequential_fold(events)
    shuffled = random.Random(5).sample(events, len(events)) + events[::40]
    log, out = f"{scratch}/src/cart_events.parquet", f"{scratch}/out"
    for at in range(0, len(shuffled), 60):
        example.frame(spark, "cart_events", shuffled[at : at + 60]).coalesce(1).write.mode("append").parquet(log)
    got = jobs.cart_state_stream(spark, f"{scratch}/src", out_dir=out, max_files_per_trigger=1).collect()
    assert {(r.cart_id, r.product_id): r.quantity for r in got} == expected
    # Readers open the newest merged table and what came after it.
    merged = max(int(p.name[6:]) for p in Path(f"{out}/emits-finished/merged=true").glob("batch=*"))
    read = {int(f.split("/batch=")[1].split("/")[0]) for f in jobs.read_cart_state(spark, out).inputFiles()}
    assert merged >= 3 and min(read) == merged and len(read) <= 4
    # A merge that was cut short has no record, and changes nothing.
    half = spark.createDataFrame([(1, 999, 5, 77)], jobs.CART_OUTPUT.schema)
    half.write.parquet(f"{out}/emits/batch={merged + 1}/attempt=9999")
    assert {(r.cart_id, r.product_id): r.quantity for r in jobs.read_cart_state(spark, out).collect()} == expected
    held = [q for q in expected.values() if q > 0]
    demand = jobs.live_cart_demand_stream(spark, f"{scratch}/src", out_dir=out).collect()
    assert (sum(r.carts for r in demand), sum(r.units for r in demand)) == (len(held), sum(held))


def test_live_seller_sales_counts_repeated_ids_once(spark, scratch):
    orders = example.frame(spark, "shop_orders")
    src = f"{scratch}/src"
    orders.write.parquet(f"{src}/shop_orders.parquet")
    orders.filter(F.col("id") <= 2).write.mode("append").parquet(f"{src}/shop_orders.parquet")
    got = {r.scout_name: (r.total_sales, r.order_count) for r in jobs.live_seller_sales_stream(spark, src, out_dir=f"{scratch}/out").collect()}
    want = {r.scout_name: (r.total_sales, r.order_count) for r in sellers.seller_order_totals(orders).collect()}
    assert got == want == {"Ana": (D("41.00"), 2), "Ben": (D("15.00"), 1), "Cy": (D("15.00"), 1), "Eli": (D("0.00"), 1)}


def test_order_status_stream_out_of_order(spark, scratch):
    src = f"{scratch}/src"
    example.write_tables(spark, src)
    reqs = example.frame(spark, "status_changes", [(5, 1, "Pending"), (2, 1, "Paid"), (9, 2, "Paid"), (3, 99, "Paid")])
    # the later requests land in the log first
    reqs.filter(F.col("seq") >= 5).write.mode("append").parquet(f"{src}/status_changes.parquet")
    reqs.filter(F.col("seq") < 5).write.mode("append").parquet(f"{src}/status_changes.parquet")
    got = {r.id: (r.status, r.last_seq) for r in jobs.order_status_stream(spark, src, out_dir=f"{scratch}/out").collect()}
    assert got == {1: ("Pending", 5), 2: ("Paid", 9)}


def test_requests_wait_for_their_order(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    example.write_tables(spark, src)
    reqs = example.frame(spark, "status_changes", [(1, 50, "Paid"), (2, 1, "Pending")])
    reqs.coalesce(1).write.mode("append").parquet(f"{src}/status_changes.parquet")
    assert [tuple(r) for r in jobs.order_status_stream(spark, src, out_dir=out).collect()] == [(1, "Pending", 2)]
    late = example.frame(spark, "shop_orders").filter("id = 1").withColumn("id", F.lit(50).cast("bigint"))
    late.coalesce(1).write.mode("append").parquet(f"{src}/shop_orders.parquet")
    # an attempt that never finished is not read
    half = spark.createDataFrame([(1, "Paid", 9)], jobs.STATUS_OUTPUT.schema)
    half.write.parquet(f"{out}/emits/batch=0/attempt=9999")
    got = {tuple(r) for r in jobs.order_status_stream(spark, src, out_dir=out).collect()}
    assert got == {(1, "Pending", 2), (50, "Paid", 1)}


def test_idle_carts_expire_when_asked(spark, scratch):
    import datetime as dt
    import time

    ts = example._ts("2026-01-05 10:00:00")
    src, out = f"{scratch}/src", f"{scratch}/out"
    first = example.frame(spark, "cart_events", [(1, 1, ts, "add", 5, 2), (2, 2, ts, "add", 6, 1)])
    first.coalesce(1).write.parquet(f"{src}/cart_events.parquet")
    # longer than a cold first micro-batch, so only a real pause expires a cart
    idle = dt.timedelta(seconds=30)
    got = jobs.cart_state_stream(spark, src, out_dir=out, idle_timeout=idle).collect()
    assert {(r.cart_id, r.product_id): r.quantity for r in got} == {(1, 5): 2, (2, 6): 1}
    time.sleep(33)
    # cart 2 stays active, cart 1 sits idle past the timeout
    later = example.frame(spark, "cart_events", [(2, 3, ts, "add", 6, 4)])
    later.coalesce(1).write.mode("append").parquet(f"{src}/cart_events.parquet")
    got = jobs.cart_state_stream(spark, src, out_dir=out, idle_timeout=idle).collect()
    if (1, 5) in {(r.cart_id, r.product_id) for r in got}:
        # expiry needs one micro-batch after the deadline; a loaded machine
        # may end the run before it, so drain once more without new data
        got = jobs.cart_state_stream(spark, src, out_dir=out, idle_timeout=idle).collect()
    assert {(r.cart_id, r.product_id): r.quantity for r in got} == {(2, 6): 5}


def test_many_carts_share_one_state_entry(spark, scratch, monkeypatch):
    """Groups of carts keep the carts apart, also when their events come in
    small packs, out of order and over two runs."""
    for module, name, value in ((jobs, "CART_GROUPS", 2), (jobs.cart_fold, "PACK_EVENTS", 50), (jobs.cart_fold, "CHUNK_EVENTS", 8)):
        monkeypatch.setattr(module, name, value)
    events = [(cart * 31, *rest) for cart, *rest in random_events(13, 600)]
    expected, _ = sequential_fold(events)
    shuffled = random.Random(6).sample(events, len(events)) + events[::30]
    log, out = f"{scratch}/src/cart_events.parquet", f"{scratch}/out"
    for part in (shuffled[:350], shuffled[350:]):
        example.frame(spark, "cart_events", part).coalesce(1).write.mode("append").parquet(log)
        query = jobs.start_cart_state_stream(jobs.stream_table(spark, f"{scratch}/src", "cart_events"), out)
        query.awaitTermination()
        assert len({cart for cart, *_ in events}) > 2
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 2
    assert {(r.cart_id, r.product_id): r.quantity for r in jobs.read_cart_state(spark, out).collect()} == expected


def test_live_demand_counts_each_cart_of_a_group(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "CART_GROUPS", 1)
    ts = example._ts("2026-01-05 10:00:00")
    events = [(cart, cart, ts, "add", 5 + cart % 2, cart) for cart in range(1, 41)] + [(40, 41, ts, "clear", None, None)]
    example.frame(spark, "cart_events", events).write.parquet(f"{scratch}/src/cart_events.parquet")
    demand = jobs.live_cart_demand_stream(spark, f"{scratch}/src", out_dir=f"{scratch}/out").collect()
    assert {tuple(r) for r in demand} == {(5, 19, 380), (6, 20, 400)}


def test_a_backlog_of_small_files_is_taken_at_once(spark, scratch):
    """Every micro-batch rewrites the state of the groups that it meets, so
    their number must not grow with the number of files."""
    events = random_events(14, 400)
    expected, _ = sequential_fold(events)
    example.frame(spark, "cart_events", events).repartition(40).write.parquet(f"{scratch}/src/cart_events.parquet")
    assert len(list(Path(f"{scratch}/src/cart_events.parquet").glob("*.parquet"))) == 40
    got = jobs.cart_state_stream(spark, f"{scratch}/src", out_dir=f"{scratch}/out").collect()
    assert {(r.cart_id, r.product_id): r.quantity for r in got} == expected
    assert [p.name for p in Path(f"{scratch}/out/emits").glob("batch=*")] == ["batch=0"]
