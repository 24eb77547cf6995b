"""The four gold KPIs of the case portfolio.

Each KPI is one ``groupBy().agg()`` over silver: a partial aggregate next to
the scan, a hash shuffle on the (low-cardinality) keys and a final
aggregate.  Means are row means (``sum / count(*)``), not ``avg``: a null
duration adds nothing but still counts.  Serving order is applied by
:func:`served`, separately, because a stored table promises no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import count_if, money_sum, pct_of, row_mean
from pleito.operators.clean import closed_cases
from pleito.operators.sql_reference import SILVER_CTE, msum, rnd


def outcome_rates(silver: DataFrame, by: str = "area_juridica") -> DataFrame:
    """Share of closed cases won and settled per ``by`` (gold_kpi_sucesso_area).

    Rates divide, multiply by 100 and round half up, in double; closed rows
    with a null or other outcome count in the denominator only.
    """
    out = (
        closed_cases(silver)
        .groupBy(by)
        .agg(
            count_if(F.col("resultado_final") == S.OUTCOME_WON).alias("_won"),
            count_if(F.col("resultado_final") == S.OUTCOME_SETTLED).alias("_settled"),
            F.count(F.lit(1)).alias("total_processos_finalizados"),
        )
    )
    return out.select(
        by,
        pct_of("_won", "total_processos_finalizados").alias("taxa_sucesso_ganho_pct"),
        pct_of("_settled", "total_processos_finalizados").alias("taxa_acordo_pct"),
        "total_processos_finalizados",
    )


def resolution_time(silver: DataFrame,
                    by: tuple[str, ...] = ("tipo_processo", "instancia")) -> DataFrame:
    """Row mean of days to resolution of closed cases per ``by`` (gold_kpi_tempo_resolucao)."""
    out = closed_cases(silver).groupBy(*by).agg(
        F.sum("duracao_dias").alias("_days"),
        F.count(F.lit(1)).alias("total_processos_finalizados"),
    )
    return out.select(
        *by,
        row_mean("_days", "total_processos_finalizados").alias("tempo_medio_dias"),
        "total_processos_finalizados",
    )


def cost_profile(silver: DataFrame, by: str = "resultado_final") -> DataFrame:
    """Row means of costs and claim of closed cases per outcome (gold_kpi_custo_resultado).

    Money is summed exactly to the cent before dividing by the row count.
    """
    measures = {
        "custo_medio_total": "custo_total_processo",
        "custo_medio_custas": "custos_legais",
        "custo_medio_honorarios": "honorarios_advogado",
        "valor_causa_medio": "valor_causa",
    }
    out = closed_cases(silver).groupBy(by).agg(
        *[money_sum(src).alias(f"_{name}") for name, src in measures.items()],
        F.count(F.lit(1)).alias("total_processos_finalizados"),
    )
    return out.select(
        by,
        *[row_mean(f"_{name}", "total_processos_finalizados").alias(name) for name in measures],
        "total_processos_finalizados",
    )


def workload(silver: DataFrame,
             by: tuple[str, ...] = ("responsavel_interno", "escritorio_externo")) -> DataFrame:
    """Cases per (in-house owner, outside firm) over every row (gold_kpi_distribuicao_responsavel)."""
    return silver.groupBy(*by).agg(F.count(F.lit(1)).alias("total_processos"))


def served(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Serving order: ``measure`` descending with nulls last, then keys ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def min_support(df: DataFrame, count_col: str, n: int = 5) -> DataFrame:
    """Groups with at least ``n`` rows (a HAVING on an aggregated count)."""
    return df.filter(F.col(count_col) >= n)


def top_k(df: DataFrame, measure: str, k: int, keys: list[str]) -> DataFrame:
    """The first ``k`` rows in serving order; planned as a bounded top-k."""
    return served(df, measure, keys).limit(k)


def first_rows(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (otherwise any ``n`` rows)."""
    if order:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.limit(n)


OUTCOME_RATES_SQL = SILVER_CTE + f"""
SELECT area_juridica,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Ganho')::DOUBLE / count(*) * 100")} AS taxa_sucesso_ganho_pct,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Acordo')::DOUBLE / count(*) * 100")} AS taxa_acordo_pct,
       count(*)::BIGINT AS total_processos_finalizados
FROM silver WHERE status = 'Finalizado'
GROUP BY area_juridica
"""

RESOLUTION_TIME_SQL = SILVER_CTE + f"""
SELECT tipo_processo, instancia,
       {rnd("sum(duracao_dias)::DOUBLE / count(*)")} AS tempo_medio_dias,
       count(*)::BIGINT AS total_processos_finalizados
FROM silver WHERE status = 'Finalizado'
GROUP BY tipo_processo, instancia
"""

COST_PROFILE_SQL = SILVER_CTE + f"""
SELECT resultado_final,
       {rnd(msum("custo_total_processo") + " / count(*)")} AS custo_medio_total,
       {rnd(msum("custos_legais") + " / count(*)")} AS custo_medio_custas,
       {rnd(msum("honorarios_advogado") + " / count(*)")} AS custo_medio_honorarios,
       {rnd(msum("valor_causa") + " / count(*)")} AS valor_causa_medio,
       count(*)::BIGINT AS total_processos_finalizados
FROM silver WHERE status = 'Finalizado'
GROUP BY resultado_final
"""

WORKLOAD_SQL = SILVER_CTE + """
SELECT responsavel_interno, escritorio_externo, count(*)::BIGINT AS total_processos
FROM silver GROUP BY responsavel_interno, escritorio_externo
"""
