"""Scalar and aggregate column helpers.

Money is summed as ``decimal`` so totals are exact to the cent whatever the
order in which partitions are combined; a double sum would move the last
cent with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used for exact money sums: 26 integer digits, 2 decimals.  The sum of
# a decimal(28, 2) column is decimal(38, 2).
MONEY_TYPE = T.DecimalType(28, 2)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_key(id_col: str | Column = "id_processo") -> Column:
    """Case key: the case number with every non-ASCII-digit character removed.

    Source systems write the same number with or without punctuation, so
    ``0012345-67.2021.8.26.0100`` and ``00123456720218260100`` are one case.
    """
    return F.regexp_replace(_col(id_col), r"[^0-9]", "")


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date only when it is exactly ``fmt`` and a real day.

    ``''``, null, other layouts (``dd/MM/yyyy``, ``2021-1-5``) and impossible
    days (``2021-02-30``) give null instead of failing under ANSI mode.
    """
    return F.try_to_date(_col(c), fmt)


def fill_money(c: str | Column, value: float = 0.0) -> Column:
    """Null or NaN money becomes ``value``; anything else is kept."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(value)).otherwise(x)


def money(c: str | Column) -> Column:
    """Money as an exact decimal (NaN becomes null instead of failing)."""
    return _col(c).try_cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money to the cent, returned as double (null when empty)."""
    return F.sum(money(c)).cast("double")


RATIO_TYPE = T.DecimalType(38, 18)


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column that does not depend on summation order.

    Values are summed as ``decimal(38, 18)`` (each rounded from its shortest
    decimal form), so the result is the same under any partitioning and run
    after run.  Meant for bounded values such as ratios.
    """
    x = _col(c).try_cast(RATIO_TYPE)
    return F.sum(x).cast("double") / F.count(x)


def money_mean(c: str | Column) -> Column:
    """Mean of money from its exact sum to the cent (null values ignored)."""
    return F.sum(money(c)).cast("double") / F.count(money(c))


def money_stddev_pop(c: str | Column) -> Column:
    """Population standard deviation of money from exact sums of x and x squared.

    The sums and their difference are exact decimals, so equal values deviate
    by 0 and the order in which partitions are combined does not matter.
    """
    x = money(c)
    n = F.count(x)
    total = F.sum(x).cast("decimal(20,2)")
    spread = n.cast("decimal(19,0)") * F.sum(x * x).cast("decimal(38,4)") - total * total
    return F.sqrt(spread.cast("double")) / n


def half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(c), scale)


def row_mean(total: str | Column, rows: str | Column, scale: int = 2) -> Column:
    """Mean over all rows of a group: ``round(total / rows, scale)``.

    Unlike ``avg``, a null value adds nothing to ``total`` but still counts in
    ``rows``; a null ``total`` (all values null) gives null.
    """
    return half_up(_col(total).cast("double") / _col(rows), scale)


def pct_of(part: str | Column, whole: str | Column, scale: int = 2,
           scale_first: bool = False) -> Column:
    """Percentage of ``part`` in ``whole``, in double, rounded half up.

    By default the share is divided first and then multiplied by 100
    (23 of 160 gives 14.37); ``scale_first`` multiplies by 100 before
    dividing (23 of 160 gives 14.38).  Null when ``whole`` is 0.
    """
    p = _col(part).cast("double")
    w = _col(whole).cast("double")
    raw = (F.lit(100.0) * p) / w if scale_first else (p / w) * F.lit(100.0)
    return F.when(w == 0, F.lit(None).cast("double")).otherwise(half_up(raw, scale))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
