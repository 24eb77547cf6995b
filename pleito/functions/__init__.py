"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from pleito.functions.columns import (
    case_key,
    count_if,
    exact_mean,
    fill_money,
    half_up,
    money,
    money_mean,
    money_stddev_pop,
    money_sum,
    month_start,
    pct_of,
    row_mean,
    strict_date,
    utc_date,
)

__all__ = [
    "case_key",
    "count_if",
    "exact_mean",
    "fill_money",
    "half_up",
    "money",
    "money_mean",
    "money_stddev_pop",
    "money_sum",
    "month_start",
    "pct_of",
    "row_mean",
    "strict_date",
    "utc_date",
]
