"""Current state of each case from repeated extracts.

Cases are extracted several times and by systems that format the case number
differently.  These operators key rows by the digits of the number and keep
the latest snapshot by row number.  Spark keeps only each case's first row of
every task before the shuffle, so a case with many snapshots never gathers its
rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import case_key
from pleito.operators.clean import to_silver


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (files loaded twice); nulls and NaN compare equal."""
    return df.dropDuplicates()


def latest_by_key(df: DataFrame, key: Column | str, order: list[str],
                  key_name: str = "chave", tiebreak: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple; the key column first.

    ``order`` columns are compared lexicographically, then ``tiebreak``;
    rows tied on all of them must be interchangeable.  Rows move as plain
    columns, so the scan and the shuffle hold only those that a query uses, and
    the ordering once.  Each task keeps one row per key before the shuffle, so a
    key with many rows never gathers them in one task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    latest = Window.partitionBy(key_name).orderBy(*[F.desc(c) for c in order + (tiebreak or [])])
    return (
        df.select(key_col.alias(key_name), *df.columns)
        .withColumn("_n", F.row_number().over(latest))
        .filter("_n = 1")
        .drop("_n")
    )


def current_snapshot(bronze: DataFrame) -> DataFrame:
    """Each case's latest extract: key ``chave`` then the 20 bronze columns.

    The latest ``extraido_em`` wins whatever its landing time, so a snapshot
    that lands late never beats a newer one; ties go to the latest
    ``carregado_em``.
    """
    return latest_by_key(bronze.select(*S.BRONZE_COLUMNS), case_key("id_processo"),
                         ["extraido_em", "carregado_em"], tiebreak=["id_processo"])


def portfolio(bronze: DataFrame, as_of: dt.date | str | None = S.DEFAULT_AS_OF) -> DataFrame:
    """The current portfolio: silver of each case's latest snapshot, keyed by ``chave``."""
    return to_silver(current_snapshot(bronze), as_of, keep=["chave"])


BRONZE_DISTINCT_ROWS_SQL = """
SELECT DISTINCT id_processo, tipo_processo, area_juridica, data_distribuicao, data_sentenca,
       data_transito_julgado, status, valor_causa, resultado_final, custos_legais,
       honorarios_advogado, responsavel_interno, escritorio_externo, tribunal, comarca,
       instancia, risco_inicial, extraido_em, carregado_em, origem
FROM processos
"""
