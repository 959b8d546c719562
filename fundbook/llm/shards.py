"""Cutting a table into shards of near equal bytes, by histogram sort.

Rows are ordered by a key that starts with a hash of their group, so equal
texts stand together and everything else in random order.  The cuts are
searched without moving a row: every task counts the exact bytes between
candidate boundaries, the boundaries around each wanted cut are refined, and
counting repeats until all cuts meet the tolerance.  Then rows are exchanged
once, in key order, which also gives them their slots.

A cut falls between two groups where the tolerance allows; a group too large
for that is divided, so copies of one text never make a shard larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.operators.relational import number_rows
from fundbook.sources.storage import materialize

SHARDS = 24
#: How far a cut may lie from its place, as a share of a shard's bytes.
TOLERANCE = 0.005
#: Candidate boundaries around each cut and counting pass.
PROBES = 64
#: Bytes of a key: hash of the group, hash of the row, number of the row.
KEY_BYTES, ROW_BITS = 24, 128
#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 8


def _count_cells(batches: Iterator[pa.RecordBatch], bounds: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Bytes, rows, first and last key of each cell between two bounds."""
    edges = np.array(bounds, f"S{KEY_BYTES}")
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch.column("_key").to_pylist()), f"S{KEY_BYTES}")
        order = np.argsort(keys)
        ends = np.concatenate([[0], np.searchsorted(keys[order], edges), [len(keys)]])
        sums = np.concatenate([[0], np.cumsum(batch.column("_size").to_numpy()[order])])
        cells = np.flatnonzero(np.diff(ends))
        first, last = ends[cells], ends[cells + 1]
        key = lambda at: pa.array([bytes(k).ljust(KEY_BYTES, b"\0") for k in keys[order[at]]], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(sums[last] - sums[first]), pa.array(last - first), key(first), key(last - 1)],
            ["cell", "bytes", "rows", "first", "last"],
        )


def _probes(first: int, last: int) -> set[int]:
    """Boundaries around and between two keys: between groups, or inside the
    only one."""
    unit = ROW_BITS if first >> ROW_BITS != last >> ROW_BITS else 0
    low, high = first >> unit, last >> unit
    inner = {low + 1 + (high - low - 1) * i // (PROBES - 1) for i in range(PROBES)}
    return {p << unit for p in {low, *inner, high + 1} if p << unit < 1 << 8 * KEY_BYTES}


def cuts(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """How many rows of (_key, _size) lie before each of the ``shards - 1``
    cuts, by repeated counting.  The driver sees the counts only."""
    total, n, first, last = keyed.agg(F.sum("_size"), F.count(F.lit(1)), F.min("_key"), F.max("_key")).first()
    if not n:
        return []
    number = lambda key: int.from_bytes(key, "big")
    wish = [total * i / shards for i in range(shards)]
    found, spans = {}, dict.fromkeys(range(1, shards), (number(first), number(last)))
    while spans:
        bounds = sorted({p for span in spans.values() for p in _probes(*span)})
        texts = [p.to_bytes(KEY_BYTES, "big") for p in bounds]
        cells = (
            keyed.mapInArrow(lambda batches, b=texts: _count_cells(batches, b), "cell long, bytes long, rows long, first binary, last binary")
            .groupBy("cell")
            .agg(F.sum("bytes"), F.sum("rows"), F.min("first"), F.max("last"))
            .orderBy("cell")
            .collect()
        )
        wanted, size, rows = sorted(spans), 0, 0
        for _, more, more_rows, first, last in cells:
            while wanted and wish[wanted[0]] <= size + more:
                cut = wanted.pop(0)
                off, place = min((abs(wish[cut] - size), rows), (abs(size + more - wish[cut]), rows + more_rows))
                if off <= tolerance * total / shards or first == last:
                    found[cut] = place
                    del spans[cut]
                else:
                    spans[cut] = number(first), number(last)
            size, rows = size + more, rows + more_rows
    return [found[cut] for cut in sorted(found)]


def even_shards(
    rows: DataFrame, size: Column, group: Column, row_id: Column, shards: int = SHARDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard)
    to every row, so that the sums of ``size`` are near equal.

    Rows of equal ``group`` share a shard unless that moves a cut further than
    ``tolerance`` allows.  Rows with equal ``row_id`` and group may trade
    places between runs, others don't.  A null group or id is a value of its
    own, a null size counts 0.  With fewer rows than shards some shards are
    empty.  Columns named like the added ones are replaced.
    """
    part = lambda c: F.lpad(F.hex(c), 16, "0")
    key = F.unhex(F.concat(part(F.xxhash64(group)), part(F.xxhash64(row_id)), part(F.monotonically_increasing_id())))
    keyed = materialize(
        rows.withColumns({"_key": key, "_size": F.coalesce(size, F.lit(0)).cast("long")}).drop("shard", "slot"), "shard_keys"
    )
    before = F.array(*[F.lit(n).cast("long") for n in [0, *cuts(keyed.select("_key", "_size"), shards, tolerance)]])
    placed = number_rows(keyed, [F.col("_key")], "_place")
    shard = F.size(F.filter(before, lambda n: n < F.col("_place"))) - 1
    return placed.withColumn("shard", shard).withColumn(
        "slot", F.col("_place") - 1 - F.get(before, F.col("shard"))
    ).drop("_key", "_size", "_place")


def text_bytes(text: Column) -> Column:
    """Bytes that a document takes in a shard; a null text takes none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a folder per shard, rows in slot order over the folder's files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    return even_shards(docs, F.col("size"), F.col("same_text"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
