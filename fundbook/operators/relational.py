"""Relational building blocks shared by the reports.

* :func:`number_rows`   global 1-based positions in a total order, without
  pulling all rows into one task
* :func:`rank_within` / :func:`running_sum_within`   ranks and running
  sums inside groups, spread over all tasks even for a very large group
* :func:`latest_per_key` / :func:`first_per_key`   one row per key by an
  ordering column, as a partial (map-side combined) aggregation
* :func:`lookup_by_key`   fetch rows for a whole table of keys (semi join)
* :func:`with_total_row`   append a labelled total row, even to empty input
* :func:`attach_summary`   add a one-row aggregate's columns to every row
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbook.functions.collation import name_key
from fundbook.sources.storage import materialize

def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be total.

    A plain ``row_number()`` over an unpartitioned window moves every row
    into a single task.  Instead the rows are range-partitioned and sorted
    across all tasks, and each task numbers its own rows.  That result is
    stored in the shared folder, so the per-partition counts and the
    numbered rows come from one stored copy (the optimizer would otherwise
    plan the counting branch differently, with its own range sample).  The
    counts -- one row per partition -- give each partition its offset,
    which is broadcast back.

    Rows that have a place already are stored but not moved or sorted:
    ``_part`` numbers the pieces, and ``_row`` rises by one from row to row
    of a piece.  Both must follow ``order``.
    """
    ordered = df
    if "_row" not in df.columns:
        ordered = (
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
        )
    ordered = materialize(ordered, "positions")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )


def _pick_per_key(df: DataFrame, keys: Sequence[str | Column], by: str, pick) -> DataFrame:
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_k{i}" for i in range(len(key_cols))]
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = (
        df.groupBy(*[k.alias(n) for k, n in zip(key_cols, key_names)])
        .agg(pick(payload, F.col(by)).alias("_row"))
    )
    return picked.select("_row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], by: str) -> DataFrame:
    """The row with the highest ``by`` per key (last one wins).

    Runs as an aggregation with ``max_by``, so each task first reduces its
    own rows to one per key before the shuffle: a key holding a large share
    of the rows costs no more than any other.
    """
    return _pick_per_key(df, keys, by, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], by: str) -> DataFrame:
    """The row with the lowest ``by`` per key."""
    return _pick_per_key(df, keys, by, F.min_by)


def positions_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based positions for a result bounded by design to a few thousand
    rows (a top-k result, the catalog, the roster), where one task numbering
    all of it is cheaper than a distributed sort."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``summary`` (a global aggregate) to
    every row of ``df``.

    The summary is broadcast and joined on a constant key: one build row,
    so each row of ``df`` meets exactly one summary row.
    """
    one = F.lit(1).alias("_one")
    joined = df.select("*", one).join(F.broadcast(summary.select("*", one)), "_one")
    return joined.drop("_one")


def lookup_by_key(df: DataFrame, keys: DataFrame, on: Sequence[str], names: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a table of keys, one
    column per key).  Columns listed in ``names`` compare ignoring case and
    accents; NULL keys never match.  A semi join: each row comes back at
    most once, whatever the number of matching keys."""
    k = keys.select(*[F.col(c).alias(f"_key_{c}") for c in on])
    cond = None
    for c in on:
        left, right = df[c], k[f"_key_{c}"]
        term = name_key(left) == name_key(right) if c in names else left == right
        cond = term if cond is None else cond & term
    return df.join(k, cond, "left_semi")


def with_total_row(df: DataFrame, measures: Sequence[str], labels: dict[str, str], kind: str = "row_kind") -> DataFrame:
    """Append one labelled total row holding the sums of ``measures``.

    The total row exists even when ``df`` is empty (a grouped rollup would
    give none).  ``labels`` fills the other columns of the total row;
    ``kind`` tells detail rows ('detail') from the total ('total') so the
    total can be sorted last."""
    total = df.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(dict(df.dtypes)[m]).alias(m) for m in measures])
    fill = [
        (F.lit(labels[c]) if c in labels else F.lit(None)).cast(t).alias(c)
        for c, t in df.dtypes
        if c not in measures
    ]
    total_row = total.select(*fill, *measures).withColumn(kind, F.lit("total"))
    return df.withColumn(kind, F.lit("detail")).unionByName(total_row)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within its group of ``keys``, following
    ``order`` (which with ``keys`` must be a total order).

    A window partitioned by the keys would sort each group inside one task,
    so a group holding a large share of the rows would stall the job.
    Instead all rows are numbered globally in (keys, order) with
    :func:`number_rows`, spread over every task, and each group's first
    position, a min aggregation with map-side combining, is subtracted.
    """
    numbered = number_rows(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], "_pos")
    first = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    cond = None
    for k in keys:
        term = numbered[k].eqNullSafe(first[k])
        cond = term if cond is None else cond & term
    joined = numbered.join(first, cond, "inner").select(numbered["*"], first["_first"])
    return joined.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("bigint")).drop("_pos", "_first")


def running_sum_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: dict[str, Column], keep_place: bool = False
) -> DataFrame:
    """Add running sums per group of ``keys`` in ``order`` (ascending,
    total within a group): each output column of ``sums`` holds the sum of
    its expression over the group's rows up to and including this one.

    A window partitioned by the keys would run each group in one task.
    Here rows are range-partitioned on (keys, order) across all tasks, so a
    large group is cut into consecutive pieces.  Each piece starts from the
    totals of the same group's earlier pieces: they come as a row of their
    own before its first one, so no row has to be joined to them.

    With ``keep_place`` the result keeps each row's place (``_part`` and
    ``_row``).  Rows that have one are not sorted and stored again: their
    places must follow ``keys`` and ``order`` already.
    """
    sort = [*[F.col(k).asc_nulls_first() for k in keys], *[F.col(o).asc() for o in order]]
    placed = df
    if "_row" not in df.columns:
        placed = materialize(
            df.repartitionByRange(*sort)
            .sortWithinPartitions(*sort)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()),
            "running",
        )
    placed = placed.withColumns({f"_v_{name}": expr for name, expr in sums.items()})
    totals = placed.groupBy("_part", *keys).agg(*[F.sum(f"_v_{name}").alias(f"_v_{name}") for name in sums])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_part", *keys, *[F.coalesce(F.sum(f"_v_{name}").over(earlier), F.lit(0)).alias(f"_v_{name}") for name in sums])
    # A carried row has no place in its piece, which puts it first.
    piece = Window.partitionBy("_part", *keys).orderBy(F.col("_row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.unionByName(carry, allowMissingColumns=True).withColumns({name: F.sum(f"_v_{name}").over(piece) for name in sums})
    return summed.filter(F.col("_row").isNotNull()).drop(*([] if keep_place else ["_part", "_row"]), *[f"_v_{name}" for name in sums])
