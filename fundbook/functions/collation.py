"""How free text is compared.

Names typed by people (sellers, products, emails) are compared ignoring
case and accents but not white space, using Spark's ICU collation
``UNICODE_CI_AI``.  Fixed labels such as the booth slot or an order status
are compared ignoring case only, through their lower-case form.  A group
of spellings that compare equal is shown with its smallest spelling in
binary (UTF-8 byte) order, so the shown value does not depend on which
rows a task happened to see first.

Spark plans joins and groupings on a non-binary collation as sort-merge
joins and sort aggregates.  On fact tables the jobs therefore first
aggregate by the exact spelling (a hash aggregation with map-side
combining whose output is one row per distinct spelling), and apply the
collation only to that small result.  Label keys are plain lower-case
strings and stay hash-friendly everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"
BINARY = "UTF8_BINARY"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col: str | Column) -> Column:
    """Comparison key for a typed name: case and accents ignored."""
    return F.collate(_c(col), NAME_COLLATION)


def label_key(col: str | Column) -> Column:
    """Comparison key for a fixed label: case ignored, binary otherwise."""
    return F.lower(_c(col))


def binary(col: str | Column) -> Column:
    """The text with plain byte-wise comparison."""
    return F.collate(_c(col), BINARY)


def shown_spelling(col: str | Column) -> Column:
    """Aggregate: the smallest spelling of a group in binary order."""
    return F.min(binary(col))


def status_is(col: str | Column, status: str) -> Column:
    """Order status test ignoring case; NULL is never equal."""
    return label_key(col) == F.lit(status.lower())


def is_active_status(col: str | Column = "status") -> Column:
    """An order is active unless its status is NULL or Cancelled."""
    return _c(col).isNotNull() & (label_key(col) != F.lit("cancelled"))
