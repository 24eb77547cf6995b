"""Places, running sums and neighbours in one order over a whole table.

A window without a partition puts all rows into one task, and one partitioned
by a key puts a dominant key's rows there.  Here Spark sorts the table by
ranges, which split any key, and stores it.  What a row needs from earlier
ranges is one small row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pleito.sources import storage

_RANGE, _ROW = "_range", "_row"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared scratch root and read back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(storage.write_layer(df, storage.new_folder(spark, label)))


def in_ranges(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """``df`` sorted and stored, with the number of each row's range and its place there."""
    at = F.monotonically_increasing_id()
    ranged = df.orderBy(*order).withColumn(_ROW, at)
    return stored(ranged.withColumn(_RANGE, F.shiftright(_ROW, 33).cast("int")), "em-ordem")


def _before(ranged: DataFrame, amount: Column) -> Column:
    """Sum of ``amount`` over all earlier ranges."""
    sums = {r[_RANGE]: r["n"] for r in ranged.groupBy(_RANGE).agg(F.sum(amount).alias("n")).collect()}
    total, before = 0, []
    for k in range(max(sums, default=-1) + 1):
        before.append(total)
        total += sums.get(k) or 0
    return F.element_at(F.lit(before or [0]).cast("array<long>"), F.col(_RANGE) + 1)


def numbered(df: DataFrame, order: list[str | Column], name: str = "lugar") -> DataFrame:
    """Add each row's place in the whole order, from 1."""
    ranged = in_ranges(df, order)
    place = _before(ranged, F.lit(1)) + F.col(_ROW).bitwiseAND((1 << 33) - 1) + 1
    return ranged.withColumn(name, place).drop(_RANGE, _ROW)


def counted_before(df: DataFrame, order: list[str | Column], counted: Column, name: str) -> DataFrame:
    """Add the number of rows for which ``counted`` holds before each row."""
    ranged = in_ranges(df, order)
    one = counted.cast("long")
    earlier = Window.partitionBy(_RANGE).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    found = _before(ranged, one) + F.coalesce(F.sum(one).over(earlier), F.lit(0))
    return ranged.withColumn(name, found).drop(_RANGE, _ROW)


def with_previous(df: DataFrame, order: list[str | Column], name: str = "anterior") -> DataFrame:
    """Add the row before each row in the whole order as a struct; null for the first."""
    row = F.struct(*[F.col(c) for c in df.columns])
    ranged = in_ranges(df, order)
    last = ranged.groupBy(_RANGE).agg(F.max_by(row, _ROW).alias("_last"))
    # One row per range, so this window stays small.
    border = last.select(_RANGE, F.lag("_last").over(Window.orderBy(_RANGE)).alias("_last"))
    inner = F.lag(row).over(Window.partitionBy(_RANGE).orderBy(_ROW))
    return ranged.withColumn(name, inner).join(F.broadcast(border), _RANGE).select(
        *df.columns, F.coalesce(name, "_last").alias(name))


def last_seen(df: DataFrame, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """Add the latest non-null ``value`` of all rows before each row in the whole order."""
    ranged = in_ranges(df.withColumn(name, value), order)
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(_RANGE).agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.col(_ROW))).alias("_end"))
    # One row per range, so this window stays small.
    border = ends.select(_RANGE, F.last("_end", True).over(earlier().orderBy(_RANGE)).alias("_end"))
    inner = F.last(name, True).over(earlier(_RANGE).orderBy(_ROW))
    return ranged.withColumn(name, inner).join(F.broadcast(border), _RANGE).select(
        *df.columns, F.coalesce(name, "_end").alias(name))
