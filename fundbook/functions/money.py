"""Money and number expressions.

Money stays decimal end to end.  Sums widen to ``decimal(20,2)`` and are
never narrowed, because one seller's season total can already exceed
``decimal(10,2)``.  Rounding is half away from zero, which is what
Spark's ``round`` does on decimals.  Rates are passed as ``Decimal`` so that
products stay exact instead of turning into doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbook.sources.schemas import MONEY_SUM

FUND_RATE = Decimal("0.10")  # share of profit kept by the troop fund
SELLER_RATE = Decimal("0.90")  # share of profit owed to the seller


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zero_if_null(col: str | Column) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def money_or_zero(col: str | Column) -> Column:
    """A money value with NULL read as 0.00."""
    return F.coalesce(_c(col), F.lit(Decimal("0.00")))


def cents(col: str | Column, dtype: T.DecimalType = MONEY_SUM) -> Column:
    """Round half away from zero to cents and fix the result type."""
    return F.round(_c(col), 2).cast(dtype)


def rate(value: Decimal | str | float) -> Column:
    """An exact decimal literal for a rate such as 0.10."""
    return F.lit(Decimal(str(value)))


def sum_money(col: str | Column) -> Column:
    """Aggregate: sum of money with NULL as 0, 0.00 for an empty group."""
    return F.coalesce(F.sum(_c(col)), F.lit(Decimal("0.00"))).cast(MONEY_SUM)


def sum_units(col: str | Column) -> Column:
    """Aggregate: sum of integer quantities with NULL as 0, as bigint."""
    return F.coalesce(F.sum(_c(col).cast("bigint")), F.lit(0).cast("bigint"))


def format_amount(col: str | Column, places: int = 2) -> Column:
    """Display text: rounded half away from zero, comma thousands
    separators, ``places`` decimals (``1234567.5`` gives ``1,234,567.50``).

    ``format_number`` on its own rounds half to even, so the value is
    rounded first.
    """
    return F.format_number(F.round(_c(col), places), places)
