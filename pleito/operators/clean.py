"""Bronze to silver: typing, derived dates, durations and total cost.

Every step is a narrow projection, so the whole chain runs in one
whole-stage-codegen stage next to the scan with no shuffle.  Silver keeps
every bronze row: nothing is deduplicated, trimmed or rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import fill_money, strict_date
from pleito.sources.tables import conform


def conform_cases(df: DataFrame) -> DataFrame:
    """The 17 case columns in bronze order with bronze types; load columns dropped."""
    return conform(df, S.CASE_SCHEMA, parse=True)


def parse_dates(df: DataFrame, cols: list[str] | None = None,
                fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse date text strictly; anything that is not an exact real date is null."""
    cols = S.DATE_COLUMNS if cols is None else cols
    return df.withColumns({c: strict_date(c, fmt) for c in cols})


def typed(df: DataFrame) -> DataFrame:
    """Silver layout before derivation: conformed columns and parsed dates.

    Money stays double with null and NaN kept; filling is a later step.
    """
    return parse_dates(conform_cases(df))


def cast_amounts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Money columns as double; text that is not a number becomes null, not an error."""
    cols = S.MONEY_COLUMNS if cols is None else cols
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def _as_of_col(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def with_end_date(df: DataFrame, as_of: dt.date | str | Column | None = S.DEFAULT_AS_OF,
                  status_col: str = "status") -> DataFrame:
    """Add ``data_fim_processo``.

    An open case (status exactly ``Ativo``) ends on ``as_of`` even when it
    already carries a judgment date.  Any other status, null or misspelt
    included, ends on the final-judgment date, else the judgment date.
    ``as_of=None`` uses the session's current date.
    """
    end = (
        F.when(F.col(status_col) == S.STATUS_OPEN, _as_of_col(as_of))
        .otherwise(F.coalesce(F.col("data_transito_julgado"), F.col("data_sentenca")))
    )
    return df.withColumn("data_fim_processo", end)


def with_duration(df: DataFrame, start: str = "data_distribuicao",
                  end: str = "data_fim_processo") -> DataFrame:
    """Add ``duracao_dias``: calendar days from ``start`` to ``end``, unclamped."""
    return df.withColumn("duracao_dias", F.datediff(F.col(end), F.col(start)))


def fill_amounts(df: DataFrame, cols: list[str] | None = None,
                 value: float = 0.0) -> DataFrame:
    """Replace null and NaN money with ``value``."""
    cols = S.MONEY_COLUMNS if cols is None else cols
    return df.withColumns({c: fill_money(c, value) for c in cols})


def with_total_cost(df: DataFrame, parts: tuple[str, ...] = ("custos_legais",
                                                             "honorarios_advogado")) -> DataFrame:
    """Add ``custo_total_processo``, the sum of the (already filled) cost parts."""
    total = F.col(parts[0])
    for p in parts[1:]:
        total = total + F.col(p)
    return df.withColumn("custo_total_processo", total)


def to_silver(bronze: DataFrame, as_of: dt.date | str | Column | None = S.DEFAULT_AS_OF,
              keep: list[str] | None = None) -> DataFrame:
    """Type and clean bronze into the 20-column silver layout.

    ``keep`` names extra input columns (such as the case key) carried in front
    of the silver columns unchanged.
    """
    keep = keep or []
    carried = [F.col(c) for c in keep]
    typed_df = bronze.select(*carried, *[F.col(c) for c in S.CASE_COLUMNS])
    typed_df = conform(typed_df, _layout_with(typed_df, keep), parse=True)
    out = (
        typed_df.transform(parse_dates)
        .transform(with_end_date, as_of)
        .transform(with_duration)
        .transform(fill_amounts)
        .transform(with_total_cost)
    )
    return out.select(*keep, *S.SILVER_COLUMNS)


def _layout_with(df: DataFrame, keep: list[str]):
    from pyspark.sql import types as T

    fields = [df.schema[c] for c in keep] + list(S.CASE_SCHEMA.fields)
    return T.StructType(fields)


def closed_cases(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``Finalizado`` (case-sensitive, untrimmed)."""
    return df.filter(F.col("status") == S.STATUS_CLOSED)


def open_cases(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``Ativo``."""
    return df.filter(F.col("status") == S.STATUS_OPEN)


def _sql():
    from pleito.operators.sql_reference import SILVER_CTE, _date

    typed_cols = ", ".join(
        f"{_date(c)} AS {c}" if c in S.DATE_COLUMNS else c for c in S.CASE_COLUMNS)
    return (
        f"SELECT {typed_cols} FROM processos",
        f"""SELECT id_processo, status, data_fim_processo,
       datediff('day', data_distribuicao, data_fim_processo)::INTEGER AS duracao_dias
FROM (SELECT id_processo, status, {_date('data_distribuicao')} AS data_distribuicao,
             CASE WHEN status = 'Ativo' THEN DATE '2024-06-30'
                  ELSE coalesce({_date('data_transito_julgado')}, {_date('data_sentenca')}) END
             AS data_fim_processo
      FROM processos)""",
        SILVER_CTE + "SELECT * FROM silver WHERE status = 'Finalizado'",
        SILVER_CTE + "SELECT * FROM silver",
    )


SILVER_TYPED_SQL, CASE_END_AND_DURATION_SQL, CLOSED_CASES_SQL, SILVER_SQL = _sql()

CASE_TOTAL_COST_SQL = """
SELECT id_processo, v AS valor_causa, c AS custos_legais, h AS honorarios_advogado,
       c + h AS custo_total_processo
FROM (SELECT id_processo,
             CASE WHEN valor_causa IS NULL OR isnan(valor_causa) THEN 0.0 ELSE valor_causa END AS v,
             CASE WHEN custos_legais IS NULL OR isnan(custos_legais) THEN 0.0 ELSE custos_legais END AS c,
             CASE WHEN honorarios_advogado IS NULL OR isnan(honorarios_advogado) THEN 0.0
                  ELSE honorarios_advogado END AS h
      FROM processos)
"""
