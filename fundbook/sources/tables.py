"""Readers for the shop's tables.

Tables live in one location (a directory or bucket prefix).  Each table is
``<location>/<name>.parquet`` where ``name`` is the table name, optionally
preceded by a namespace prefix (``<prefix>_<table>``) so several shops can
share one location.  A table may be a single Parquet file or a directory of
part files; Spark reads both the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundbook.sources.schemas import SCHEMAS


def table_name(table: str, prefix: str | None = None) -> str:
    """Stored name of a table: ``<prefix>_<table>`` or just ``<table>``."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}")
    return f"{prefix}_{table}" if prefix else table


def table_path(location: str, table: str, prefix: str | None = None) -> str:
    return f"{location.rstrip('/')}/{table_name(table, prefix)}.parquet"


def scan_table(
    spark: SparkSession, location: str, table: str, prefix: str | None = None
) -> DataFrame:
    """Read one table with its declared schema.

    The schema is given to the reader, so Spark neither infers types nor
    lists footers of every file for schema merging; filters and column
    pruning of the caller reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(location, table, prefix))


def key_ranges(column: str, lowest: int, highest: int, parts: int) -> list[str]:
    """SQL conditions that cut a table into ranges of a whole-number column.

    Every row meets exactly one of them: rows without a value belong to the
    first range, and the outer ranges are open, so rows added after
    ``lowest`` and ``highest`` were read are not lost.
    """
    parts = max(1, min(parts, highest - lowest + 1))
    bounds = [lowest + (highest - lowest + 1) * i // parts for i in range(1, parts)]
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    prefix: str | None = None,
    properties: dict[str, str] | None = None,
    connections: int = 1,
) -> DataFrame:
    """Read one table from a live SQL database over JDBC.

    With several ``connections`` the table is read in as many ranges of its
    first column, side by side; it must be a whole number.  The declared
    schema is applied as a cast on top of the database's own types so that
    downstream operators see the same columns either way.
    """
    name, schema = table_name(table, prefix), SCHEMAS[table]
    if connections > 1:
        key = schema.fields[0].name
        ends = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) ends"
        low, high = spark.read.jdbc(url, ends, properties=properties).first()
        ranges = key_ranges(key, int(low or 0), int(high or 0), connections)
        raw = spark.read.jdbc(url, name, predicates=ranges, properties=properties)
    else:
        raw = spark.read.jdbc(url, name, properties=properties)
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


TABLE_PREFIX_CONF = "spark.fundbook.tablePrefix"


class Tables:
    """Lazy accessor for the tables of one location.

    ``Tables(spark, location).shop_orders`` returns the DataFrame for that
    table; nothing is read until an action runs.  Without an explicit
    ``prefix``, the session setting ``spark.fundbook.tablePrefix`` (if set)
    names the namespace, so every job can read prefixed tables.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str | None = None):
        self.spark = spark
        self.location = location
        self.prefix = prefix if prefix is not None else (spark.conf.get(TABLE_PREFIX_CONF, None) or None)

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return scan_table(self.spark, self.location, table, self.prefix)
