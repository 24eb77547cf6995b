"""Analyses behind the portfolio charts, as distributed DataFrames.

Distribution, spend, slowest districts, the risk-by-outcome contingency
table (long and wide), claim-versus-cost points and their log-log density,
and an independence test over the contingency table.  None of them collects
rows to the driver; the pivot uses a declared value list so no extra job
discovers the columns.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S
from pleito.functions.columns import count_if, half_up, money_sum, row_mean
from pleito.operators.clean import closed_cases
from pleito.operators.kpis import min_support, top_k
from pleito.operators.sql_reference import SILVER_CTE, msum, rnd


def distribution(silver: DataFrame, by: str = "risco_inicial") -> DataFrame:
    """Rows per value of ``by`` over every row, null included."""
    return silver.groupBy(by).agg(F.count(F.lit(1)).alias("count"))


def total_spend(silver: DataFrame, by: str = "escritorio_externo") -> DataFrame:
    """Exact total of ``custo_total_processo`` per ``by`` over every row, rounded to cents."""
    return silver.groupBy(by).agg(half_up(money_sum("custo_total_processo")).alias("custo_total_gastos"))


def slowest(silver: DataFrame, by: str = "comarca", k: int = 5, min_cases: int = 5) -> DataFrame:
    """The ``k`` groups of closed cases with the highest rounded row-mean duration.

    Groups need at least ``min_cases`` closed rows; the minimum applies before
    ranking.  Ties go to the key ascending with null last; null means rank
    last.  The top-k runs as a bounded ``TakeOrderedAndProject``.
    """
    grouped = closed_cases(silver).groupBy(by).agg(
        F.sum("duracao_dias").alias("_days"),
        F.count(F.lit(1)).alias("total_processos"),
    )
    means = min_support(grouped, "total_processos", min_cases).select(
        by, row_mean("_days", "total_processos").alias("tempo_medio_dias"), "total_processos")
    return top_k(means, "tempo_medio_dias", k, [by])


def contingency(silver: DataFrame, row: str = "risco_inicial",
                col: str = "resultado_final") -> DataFrame:
    """Closed rows per observed (row, col) pair, nulls included, in long form."""
    return closed_cases(silver).groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))


def contingency_matrix(silver: DataFrame, row: str = "risco_inicial",
                       col: str = "resultado_final",
                       values: list[str] | None = None, discover: bool = False) -> DataFrame:
    """Wide contingency table of closed rows: one row per ``row`` value.

    Rows with a null in either key are left out.  By default there is one
    count column per declared value (0 when absent), so the schema never
    depends on the data; other values add to no column, and conditional
    counts in one aggregate give the table without a pivot's extra shuffle.
    With ``discover=True`` the columns are the values present, found by
    Spark's pivot (bounded by ``spark.sql.pivotMaxValues``).
    """
    base = closed_cases(silver).filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    if discover:
        return base.groupBy(row).pivot(col).count().na.fill(0)
    values = S.CLOSED_OUTCOMES if values is None else values
    return base.groupBy(row).agg(*[count_if(F.col(col) == v).alias(v) for v in values])


def claim_cost_points(silver: DataFrame) -> DataFrame:
    """One point per closed row: claim value against total cost, with the outcome."""
    return closed_cases(silver).select("id_processo", "valor_causa", "custo_total_processo",
                                       "resultado_final")


def log_density(points: DataFrame, x: str = "valor_causa", y: str = "custo_total_processo",
                by: str = "resultado_final", bins_per_decade: int = 4) -> DataFrame:
    """Count points per ``by`` in log-log cells of ``bins_per_decade`` bins per decade.

    Points need positive ``x`` and ``y`` and a non-null ``by``.
    """
    b = float(bins_per_decade)
    kept = points.filter((F.col(x) > 0) & (F.col(y) > 0) & F.col(by).isNotNull())
    return (
        kept.select(
            by,
            F.floor(F.log10(F.col(x)) * b).cast("bigint").alias("x_bin"),
            F.floor(F.log10(F.col(y)) * b).cast("bigint").alias("y_bin"),
        )
        .groupBy(by, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def chi2_survival_udf():
    """Arrow-batched P(X > x) for chi-square variables, as a pandas UDF.

    The function is built here, self-contained, so it ships to Python workers
    by value.
    """
    import math

    def chi2_sf(x: float, dof: int) -> float:
        """P(X > x) for a chi-square variable with ``dof`` degrees of freedom.

        Regularised upper incomplete gamma Q(dof/2, x/2): a power series below
        ``a + 1`` and a continued fraction above (Numerical Recipes, 6.2).
        """
        if x <= 0:
            return 1.0
        a, z = dof / 2.0, x / 2.0
        lg = math.lgamma(a)
        if z < a + 1.0:
            term = total = 1.0 / a
            n = a
            for _ in range(10_000):
                n += 1.0
                term *= z / n
                total += term
                if abs(term) < abs(total) * 1e-16:
                    break
            return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - lg))
        tiny = 1e-300
        b = z + 1.0 - a
        c = 1.0 / tiny
        d = 1.0 / b
        h = d
        for i in range(1, 10_000):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            d = tiny if abs(d) < tiny else d
            c = b + an / c
            c = tiny if abs(c) < tiny else c
            d = 1.0 / d
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < 1e-16:
                break
        return min(1.0, math.exp(-z + a * math.log(z) - lg) * h)

    @F.pandas_udf(T.DoubleType())
    def chi2_sf_column(x: pd.Series, k: pd.Series) -> pd.Series:
        return x.combine(k, lambda xv, kv: chi2_sf(float(xv), int(kv))
                         if kv and kv > 0 and xv == xv else float("nan"))

    return chi2_sf_column


def chi_square(matrix: DataFrame, row: str = "risco_inicial",
               values: list[str] | None = None) -> DataFrame:
    """Pearson chi-square test of independence over a wide contingency table.

    Rows and columns whose total is 0 are dropped.  Returns one row with
    ``n``, ``graus_liberdade``, ``qui_quadrado``, ``p_valor`` and
    ``v_cramer``; the last three are null when there are no degrees of
    freedom.

    The squared difference of each cell from its expected count is summed cell
    by cell, which keeps its digits at any number of cases.  The table has one
    row per risk level; only the one-row result goes through a small
    Arrow-batched function for the p-value.
    """
    values = S.CLOSED_OUTCOMES if values is None else values
    obs = [F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in values]
    r_tot = obs[0]
    for o in obs[1:]:
        r_tot = r_tot + o
    rows = matrix.select(*[o.alias(f"_o{j}") for j, o in enumerate(obs)], r_tot.alias("_rt"))
    rows = rows.filter(F.col("_rt") > 0)
    # One row per risk level; the totals stand beside each.
    every = Window.partitionBy()
    rows = rows.withColumns({"_n": F.sum("_rt").over(every)} | {
        f"_c{j}": F.sum(f"_o{j}").over(every) for j in range(len(values))})
    chi, cols = F.lit(0.0), F.lit(0)
    for j in range(len(values)):
        expected = F.col("_rt") * F.col(f"_c{j}") / F.col("_n")
        chi = chi + F.when(expected > 0, (F.col(f"_o{j}") - expected) ** 2 / expected).otherwise(0.0)
        cols = cols + F.when(F.col(f"_c{j}") > 0, 1).otherwise(0)
    stats = rows.agg(
        F.coalesce(F.max("_n"), F.lit(0.0)).alias("_n"), F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.max(cols), F.lit(0)).alias("_cols"), F.sum(chi).alias("_chi"))
    dof = (F.greatest(F.col("_rows") - 1, F.lit(0))
           * F.greatest(F.col("_cols") - 1, F.lit(0))).cast("int")

    chi2_sf = chi2_survival_udf()
    valid = dof > 0
    chi = F.greatest(F.col("_chi"), F.lit(0.0))
    return stats.select(
        F.col("_n").cast("bigint").alias("n"),
        dof.alias("graus_liberdade"),
        F.when(valid, chi).alias("qui_quadrado"),
        F.when(valid, chi2_sf(chi, dof)).alias("p_valor"),
        F.when(valid, F.sqrt(F.try_divide(
            chi, F.col("_n") * (F.least(F.col("_rows"), F.col("_cols")) - 1)))).alias("v_cramer"),
    )


RISK_DISTRIBUTION_SQL = SILVER_CTE + """
SELECT risco_inicial, count(*)::BIGINT AS count FROM silver GROUP BY risco_inicial
"""

FIRM_SPEND_SQL = SILVER_CTE + f"""
SELECT escritorio_externo, {rnd(msum("custo_total_processo"))} AS custo_total_gastos
FROM silver GROUP BY escritorio_externo
"""

SLOWEST_DISTRICTS_SQL = SILVER_CTE + f"""
SELECT comarca, {rnd("sum(duracao_dias)::DOUBLE / count(*)")} AS tempo_medio_dias,
       count(*)::BIGINT AS total_processos
FROM silver WHERE status = 'Finalizado'
GROUP BY comarca HAVING count(*) >= 5
ORDER BY tempo_medio_dias DESC NULLS LAST, comarca ASC NULLS LAST
LIMIT 5
"""

RISK_OUTCOME_COUNTS_SQL = SILVER_CTE + """
SELECT risco_inicial, resultado_final, count(*)::BIGINT AS count
FROM silver WHERE status = 'Finalizado' GROUP BY risco_inicial, resultado_final
"""

RISK_OUTCOME_MATRIX_SQL = SILVER_CTE + """
SELECT risco_inicial,
       count(*) FILTER (WHERE resultado_final = 'Acordo')::BIGINT AS "Acordo",
       count(*) FILTER (WHERE resultado_final = 'Ganho')::BIGINT AS "Ganho",
       count(*) FILTER (WHERE resultado_final = 'Perdido')::BIGINT AS "Perdido"
FROM silver
WHERE status = 'Finalizado' AND risco_inicial IS NOT NULL AND resultado_final IS NOT NULL
GROUP BY risco_inicial
"""

CLAIM_COST_POINTS_SQL = SILVER_CTE + """
SELECT id_processo, valor_causa, custo_total_processo, resultado_final
FROM silver WHERE status = 'Finalizado'
"""

CLAIM_COST_DENSITY_SQL = SILVER_CTE + """
SELECT resultado_final,
       floor(log10(valor_causa) * 4)::BIGINT AS x_bin,
       floor(log10(custo_total_processo) * 4)::BIGINT AS y_bin,
       count(*)::BIGINT AS count
FROM silver
WHERE status = 'Finalizado' AND valor_causa > 0 AND custo_total_processo > 0
  AND resultado_final IS NOT NULL
GROUP BY ALL
"""
