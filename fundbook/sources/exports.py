"""CSV exports written in order by many tasks, and read back in file order.

An export is a folder of part files.  The rows are range-partitioned on
their position and each task writes one part in order, so no single task
has to hold or write the whole export.  The header is written as the first
row of the first part (not repeated per part), so concatenating the part
files in name order gives exactly one CSV file with one header.

Fields are quoted when needed with ``"`` and inner quotes doubled, leading
and trailing white space is kept, and NULL is written as an empty field.
Quotes, commas and line breaks inside fields survive a round trip.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbook.functions.dates import SHOP_ZONE
from fundbook.operators.relational import number_rows

_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Else a carriage return inside a field is taken for a line's end.
    "lineSep": "\n",
}


def shop_date(zone: str = SHOP_ZONE) -> str:
    """Today's date in the shop's zone, as used in export names."""
    return _dt.datetime.now(ZoneInfo(zone)).date().isoformat()


def export_name(stem: str, run_date: str | None = None) -> str:
    """File name of an export: ``<stem>_<run date>.csv``."""
    return f"{stem}_{run_date or shop_date()}.csv"


def write_ordered_csv(rows: DataFrame, position: str, header: Sequence[str], columns: Sequence[str], path: str) -> None:
    """Write ``rows`` (text columns ``columns``) in ``position`` order as an
    export with ``header`` at ``path``."""
    spark = rows.sparkSession
    head = spark.createDataFrame([(0, *header)], [position, *columns])
    body = rows.select(F.col(position).cast("bigint"), *[F.col(c).cast("string") for c in columns])
    both = head.select(F.col(position).cast("bigint"), *[F.col(c).cast("string") for c in columns]).unionByName(body)
    ordered = both.repartitionByRange(F.col(position)).sortWithinPartitions(F.col(position))
    writer = ordered.drop(position).write.mode("errorifexists")
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_ordered_csv(spark: SparkSession, path: str, columns: Sequence[str], position: str = "position") -> DataFrame:
    """Read an export back as text rows with their 1-based position in file
    order (header excluded).

    Multi-line CSV files are not split, so every part is read by one task
    in file order; the part number and the row's order inside its part give
    the file order, and the rows are numbered where they are read.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = spark.read.schema(schema)
    for key, value in _READ_OPTIONS.items():
        reader = reader.option(key, value)
    # Every exported field is text and NULL was written as an empty field,
    # so empty fields read back as ''.
    raw = reader.csv(path).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int").alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_rows(raw, [F.col("_part").asc(), F.col("_row").asc()], "_file_row")
    return numbered.filter(F.col("_file_row") > 1).select(
        (F.col("_file_row") - 1).cast("bigint").alias(position), *columns
    )
