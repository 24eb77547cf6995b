"""Scans of the source tables with declared layouts.

A source folder holds one Parquet dataset per table (``<name>.parquet``).
Each reader checks that the declared columns exist, drops extra ones and
casts to the declared types, so a drifting extract fails loudly instead of
silently producing nulls.  Projection and filters applied later still reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns of its declared layout."""


class ColumnTypeError(ValueError):
    """Raised when a column's type cannot hold only values of the declared one."""


#: Types whose values all fit the declared type unchanged.
_FITS = {
    "void": {"string", "double", "bigint", "date", "timestamp"},
    "tinyint": {"bigint", "double"},
    "smallint": {"bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "timestamp_ntz": {"timestamp"},
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside source folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, layout: T.StructType, parse: bool = False) -> DataFrame:
    """Select ``layout``'s columns in order with its types.

    Extra columns are dropped; a missing column raises
    :class:`MissingColumnsError`, and one whose values might not fit the
    declared type a :class:`ColumnTypeError`, so no value is lost on the way.
    With ``parse``, values of other types are read as the declared one instead,
    and those that don't fit become null.
    """
    present = set(df.columns)
    missing = [f.name for f in layout.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks columns {missing}")
    cols = []
    for f in layout.fields:
        given, declared = df.schema[f.name].dataType.simpleString(), f.dataType.simpleString()
        if not parse and given != declared and declared not in _FITS.get(given, ()):
            raise ColumnTypeError(f"column {f.name} is {given}, expected {declared}")
        cols.append((F.col(f.name) if given == declared else F.col(f.name).try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of source folder ``root`` as stored."""
    return spark.read.parquet(table_path(root, name))


def read_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Raw case-record extracts (``processos``) in the 20-column bronze layout."""
    return conform(read_table(spark, root, "processos"), S.BRONZE_SCHEMA)


def read_movements(spark: SparkSession, root: str) -> DataFrame:
    """Docket movements feed (``andamentos``)."""
    return conform(read_table(spark, root, "andamentos"), S.MOVEMENT_SCHEMA)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Legal cost ledger (``despesas``)."""
    return conform(read_table(spark, root, "despesas"), S.LEDGER_SCHEMA)


def read_firms(spark: SparkSession, root: str) -> DataFrame:
    """Register of outside law firms (``escritorios``)."""
    return read_table(spark, root, "escritorios")


def read_areas(spark: SparkSession, root: str) -> DataFrame:
    """Case-type taxonomy (``areas``): practice area and the type it belongs to."""
    return read_table(spark, root, "areas")
