"""Structured Streaming jobs: live cart contents, live booth totals, live
seller sales and live order status.

Every job reads a table as a stream of appended files with its declared
schema, keeps its state in a checkpoint under the job's folder, and writes
each micro-batch's changed rows with ``foreachBatch`` into a new folder
named after the batch id and the attempt.  A finished attempt is then
recorded in one small file.  A batch replayed after a restart writes the
same rows again under a new attempt; readers keep one finished attempt per
batch, so the output counts every batch exactly once although the sink is
plain Parquet and nothing is overwritten.  The current result
is the newest row per key across batches.  Every ``MERGE_EVERY`` batches the
newest rows so far are written as one merged table, and readers open only
the newest merged table and the batches after it.

State stores need binary-stable keys, so streams keep per-key state by the
exact spelling of a name; spellings that compare equal (case and accents
ignored) are folded together when the result is read, which is exact for
sums and counts.

The job functions (``cart_state_stream`` and the others) run the stream
over everything available and stop (``availableNow``), which is how a
scheduled incremental job runs; ``start_*`` functions return the running
query for continuous use.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundbook.functions.collation import is_active_status, name_key, shown_spelling
from fundbook.functions.money import sum_money, sum_units
from fundbook.operators.carts import CLEAR, cart_operations
from fundbook.streaming import cart_fold
from fundbook.sources.schemas import MONEY_SUM, SCHEMAS
from fundbook.sources.storage import run_dir
from fundbook.sources.tables import TABLE_PREFIX_CONF, Tables, table_path


#: Batches between two merges of a stream's output.
MERGE_EVERY = 16


class StreamOutput(NamedTuple):
    """Columns that a stream emits, its keys, and the column that grows from a
    key's older rows to its newer ones (by default the batch)."""

    schema: str
    keys: tuple[str, ...]
    version: str = "_batch"


def stream_table(
    spark: SparkSession,
    location: str,
    table: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of appended Parquet files; a micro-batch takes
    at most so many files, or files of about so many bytes.

    A table stored as a directory of part files is streamed directly; a
    table stored as one file is streamed from its folder with a file-name
    filter, so later files written under that name are picked up too.
    """
    path = table_path(location, table, spark.conf.get(TABLE_PREFIX_CONF, None) or None)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _store(rows: DataFrame, folder: str, batch_id: int, merged: bool = False) -> None:
    """Write one attempt at a batch to a new folder, then record it as
    finished.  The record lies in a folder per kind and batch, so readers
    skip the records of batches they don't need."""
    attempt = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]
    rows.write.mode("errorifexists").parquet(f"{folder}/batch={batch_id}/attempt={attempt}")
    done = rows.sparkSession.range(1).select(F.lit(attempt).alias("attempt"))
    done.coalesce(1).write.mode("append").parquet(f"{folder}-finished/merged={str(merged).lower()}/batch={batch_id}")


def _batch_writer(folder: str, output: StreamOutput):
    """foreachBatch sink: every write of a micro-batch goes to a new
    ``batch=<id>/attempt=<time>`` folder and nothing is ever overwritten.
    A batch replayed after a restart produces the same rows again, and
    readers keep only its newest finished attempt.

    A merge covers the batches before the running one, which can't be
    replayed any more.  Readers ignore a merge that did not finish; the
    batch runs again and merges anew."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _store(batch, f"{folder}/emits", batch_id)
        if batch_id and batch_id % MERGE_EVERY == 0:
            merged = _current(batch.sparkSession, folder, output, before=batch_id)
            _store(merged, f"{folder}/emits", batch_id - 1, merged=True)

    return write


def _start(df: DataFrame, folder: str, name: str, output: StreamOutput, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(f"{name}_{os.path.basename(folder)}")
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_batch_writer(folder, output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _drain(query: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Process everything available, then stop a continuously triggered
    query.

    A query with processing-time timers keeps running empty batches to
    fire them, so it never looks idle to ``processAllAvailable``.  It is
    drained once a batch has read no input and the source reports no new
    data.  A failed query raises from ``awaitTermination``.
    """
    try:
        while not query.awaitTermination(poll_seconds):
            last = query.lastProgress
            if last is not None and last["numInputRows"] == 0 and not query.status["isDataAvailable"]:
                break
    finally:
        query.stop()


def _emits(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest merged table and of the batches after it, each
    batch once (its newest finished attempt), with the batch id as
    ``_batch``; with ``before`` only batches below it count.

    The driver lists one folder per batch since the last merge."""
    log = spark.read.schema("attempt string, merged boolean, batch bigint").parquet(f"{folder}/emits-finished")
    if before is not None:
        log = log.where(F.col("batch") < before)
    newest = lambda rows: rows.groupBy("batch").agg(F.max("attempt")).orderBy("batch").collect()
    chosen = newest(log.where("merged"))[-1:]
    chosen += newest(log.where(~F.col("merged") & (F.col("batch") > (chosen[0][0] if chosen else -1))))
    paths = [f"{folder}/emits/batch={batch}/attempt={attempt}" for batch, attempt in chosen]
    rows = spark.read.option("basePath", f"{folder}/emits").schema(f"{schema}, batch bigint, attempt string").parquet(*paths)
    return rows.withColumnRenamed("batch", "_batch").drop("attempt")


def _current(spark: SparkSession, folder: str, output: StreamOutput, before: int | None = None) -> DataFrame:
    """The rows emitted last for each key (NULL-safe key match)."""
    emits = _emits(spark, folder, output.schema, before)
    newest = F.max(output.version).over(Window.partitionBy(*output.keys))
    return emits.withColumn("_newest", newest).where(F.col(output.version) == F.col("_newest")).drop("_batch", "_newest")


# ------------------------------------------------------------ cart state

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Groups that the carts are dealt to by their id.  Each group with new events
#: costs one call and one rewrite of its state.  A stream can't go on from its
#: checkpoint with another number.
CART_GROUPS = 1 << 11

#: Size of the files that a micro-batch takes from a backlog of events.  A
#: micro-batch rewrites the state of every group that it has events for, so many
#: small steps would rewrite all state again and again.
BACKLOG_BYTES = 8 << 30

CART_OUTPUT = StreamOutput("cart_id bigint, version bigint, product_id bigint, quantity bigint", ("cart_id",), "version")


def start_cart_state_stream(
    events: DataFrame, folder: str, idle_timeout: _dt.timedelta | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the live cart fold over a stream of cart events.

    Events may arrive in any order and more than once.  State is kept for
    every cart and grows with the additions to a line since it was last
    set, removed or cleared.  Carts are folded in groups, ``CART_GROUPS``
    in all.  With ``idle_timeout`` a cart with no events for that long
    (processing time) is dropped and emitted as empty; by default carts
    never expire, as in the shop.
    """
    spark = events.sparkSession
    # The processor's module travels with the query, so the Python runners
    # (on the driver as well as the executors) need not import this package.
    cloudpickle.register_pickle_by_value(cart_fold)
    timeout_ms = int(idle_timeout.total_seconds() * 1000) if idle_timeout else None
    group = F.pmod(F.xxhash64("cart_id"), F.lit(CART_GROUPS)).alias("cart_group")
    product = F.when(F.col("op") == CLEAR, F.lit(0)).otherwise(F.col("product_id"))
    operations = cart_operations(events).withColumns({"product_id": product, "op": F.col("op").cast("bigint")})
    packed = operations.select(group, *cart_fold.EVENT).mapInArrow(cart_fold.pack_events, "cart_group int, events binary")
    folded = packed.groupBy("cart_group").transformWithState(
        cart_fold.CartFold(timeout_ms), cart_fold.EMITTED, "Update", "ProcessingTime" if timeout_ms else "None"
    )
    lines = folded.mapInArrow(cart_fold.unpack_lines, CART_OUTPUT.schema)
    # Keyed state of this kind lives in the RocksDB state store.  A query
    # takes its settings when it starts, so the session's own setting is
    # put back right after.
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return _start(lines, folder, "cart_state", CART_OUTPUT, available_now)
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def read_cart_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current cart lines from the emitted cart versions: each cart's newest
    version, without the marker row of an empty cart."""
    current = _current(spark, folder, CART_OUTPUT)
    return current.filter(F.col("product_id").isNotNull()).select("cart_id", "product_id", "quantity")


def cart_state_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    idle_timeout: _dt.timedelta | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every cart's contents current from the cart event stream; runs
    until the available events are drained and returns the current lines.
    A backlog is taken in steps of ``BACKLOG_BYTES``, or of so many files."""
    folder = out_dir or run_dir(spark, "cart_state_stream")
    events = stream_table(spark, tables_dir, "cart_events", max_files_per_trigger, BACKLOG_BYTES)
    if idle_timeout is None:
        _run(start_cart_state_stream(events, folder))
    else:
        # Timers keep a drain-and-stop trigger running empty batches, so an
        # expiring stream runs on a processing-time trigger and is stopped
        # once the available events are processed.
        _drain(start_cart_state_stream(events, folder, idle_timeout, available_now=False))
    return read_cart_state(spark, folder)


def live_cart_demand_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Units of each product that shoppers hold in their carts right now, and
    in how many carts, so that stock is not promised twice.  Lines at 0 or
    below don't count."""
    held = cart_state_stream(spark, tables_dir, out_dir, None, max_files_per_trigger).where("quantity > 0")
    return held.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"), F.sum("quantity").alias("units"))


# ------------------------------------------------------------ booth totals

SLOT_OUTPUT = StreamOutput(
    "shift_date date, _slot string, shift_time string, qty bigint, sales decimal(20,2), "
    "donations decimal(20,2), entries bigint",
    ("shift_date", "_slot"),
)


def start_live_slot_totals(sales: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start running booth totals per date and slot label (case ignored)."""
    sums = sales.groupBy("shift_date", F.lower("shift_time").alias("_slot")).agg(
        F.min("shift_time").alias("shift_time"),
        sum_units("qty_sold").alias("qty"),
        sum_money("total_sales").alias("sales"),
        sum_money("total_donations").alias("donations"),
        F.count(F.lit(1)).alias("entries"),
    )
    return _start(sums, folder, "slot_totals", SLOT_OUTPUT, available_now)


def read_live_slot_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder, SLOT_OUTPUT).select(
        "shift_date",
        "shift_time",
        "qty",
        "sales",
        "donations",
        (F.col("sales") + F.col("donations")).cast(MONEY_SUM).alias("total"),
        "entries",
    )


def live_slot_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running booth totals per slot as sale entries arrive; runs until the
    available entries are drained and returns the current totals."""
    folder = out_dir or run_dir(spark, "live_slot_totals")
    _run(start_live_slot_totals(stream_table(spark, tables_dir, "shift_sales"), folder))
    return read_live_slot_totals(spark, folder)


# ------------------------------------------------------------ seller sales

SELLER_OUTPUT = StreamOutput("scout_name string, total_sales decimal(20,2), order_count bigint", ("scout_name",))


def start_live_seller_sales(orders: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start running sales and order counts per exact seller spelling over
    new active orders; a repeated order id counts once.

    Counting each id once means remembering every id seen.  There is no
    event-time watermark to forget old ids by, because orders can be
    backdated.  The ids live in the state store (RocksDB keeps them on
    local disk, not in memory) and grow with the number of orders."""
    fresh = orders.dropDuplicates(["id"]).filter(is_active_status("status"))
    sums = fresh.groupBy("scout_name").agg(
        sum_money("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )
    return _start(sums, folder, "seller_sales", SELLER_OUTPUT, available_now)


def read_live_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals per seller: newest per spelling, then spellings that
    compare equal folded together."""
    newest = _current(spark, folder, SELLER_OUTPUT)
    return newest.groupBy(name_key("scout_name").alias("_k")).agg(
        shown_spelling("scout_name").alias("scout_name"),
        sum_money("total_sales").alias("total_sales"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    ).drop("_k")


def live_seller_sales_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running online sales per seller as new orders arrive."""
    folder = out_dir or run_dir(spark, "live_seller_sales")
    _run(start_live_seller_sales(stream_table(spark, tables_dir, "shop_orders"), folder))
    return read_live_seller_sales(spark, folder)


# ------------------------------------------------------------ order status

STATUS_OUTPUT = StreamOutput("id bigint, status string, last_seq bigint", ("id",))


def start_order_status(changes: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the latest status request per order id, known or not;
    requests may arrive out of seq order, and before their order."""
    latest = changes.groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq")
    )
    return _start(latest, folder, "order_status", STATUS_OUTPUT, available_now)


def read_order_status(spark: SparkSession, folder: str, orders: DataFrame) -> DataFrame:
    """The latest request of every order in ``orders`` that has one."""
    newest = _current(spark, folder, STATUS_OUTPUT)
    return newest.join(orders.select("id"), "id", "left_semi")


def order_status_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply order status requests as they arrive; the latest per order
    wins.  A request for an order that is not there yet waits for it: the
    stream keeps it, and it counts once the order table holds the order."""
    folder = out_dir or run_dir(spark, "order_status_stream")
    changes = stream_table(spark, tables_dir, "status_changes")
    _run(start_order_status(changes, folder))
    return read_order_status(spark, folder, Tables(spark, tables_dir).shop_orders)
