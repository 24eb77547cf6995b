"""Outside firms' wins against what their mix of cases would lead one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import count_if
from pleito.operators.clean import closed_cases
from pleito.operators.quality import match_firm_names


def firm_case_mix(portfolio: DataFrame, firms: DataFrame) -> DataFrame:
    """Cases, wins, expected wins and their ratio per outside firm.

    A case is expected to be won as often as all closed cases of its type,
    court level and initial risk.  In-house cases and names that are not in the
    register form one row without a firm.  Cases are counted per kind and firm
    text first, so only these counts are matched and compared.
    """
    kind = ["tipo_processo", "instancia", "risco_inicial"]
    ended = closed_cases(portfolio).filter(F.col("resultado_final").isin(S.CLOSED_OUTCOMES))
    counts = ended.groupBy(*kind, "escritorio_externo").agg(
        F.count(F.lit(1)).alias("casos"), count_if(F.col("resultado_final") == S.OUTCOME_WON).alias("ganhos"))
    same = Window.partitionBy(*kind)
    expected = F.col("casos") * F.sum("ganhos").over(same) / F.sum("casos").over(same)
    names = match_firm_names(ended, firms).select("escritorio_externo", "id_escritorio")
    sums = counts.withColumn("esperados", expected).join(names, "escritorio_externo", "left").groupBy("id_escritorio").agg(
        *[F.sum(c).alias(c) for c in ("casos", "ganhos", "esperados")])
    return sums.withColumn("indice", F.when(F.col("esperados") != 0, F.col("ganhos") / F.col("esperados")))


def _sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE

    name = r"lower(trim(regexp_replace(nfc_normalize({}), '\s+', ' ', 'g')))"
    return PORTFOLIO_CTE + f""",
fim AS (
  SELECT *, (resultado_final = 'Ganho')::INT AS g FROM portfolio
  WHERE status = 'Finalizado' AND resultado_final IN ('Ganho', 'Perdido', 'Acordo')
),
esperado AS (SELECT *, avg(g) OVER (PARTITION BY tipo_processo, instancia, risco_inicial) AS e FROM fim),
firma AS (SELECT {name.format('nome')} AS k, min(id_escritorio) AS id FROM escritorios GROUP BY 1)
SELECT id, count(*), sum(g)::BIGINT, sum(e), CASE WHEN sum(e) <> 0 THEN sum(g) / sum(e) END
FROM esperado LEFT JOIN firma ON k = {name.format('escritorio_externo')} GROUP BY id
"""


FIRM_CASE_MIX_SQL = _sql()
