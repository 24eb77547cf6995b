"""How the closed cases most like each open case ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import money
from pleito.operators.clean import closed_cases, open_cases
from pleito.operators.ordering import counted_before, stored

#: Places in a block; each open case looks into one block.  In longer blocks fewer candidates stand in two.
_BLOCK = 128


def nearest(sought: DataFrame, offered: DataFrame, groups: list[str], value: str, key: str,
            carry: list[str], k: int) -> DataFrame:
    """For each row of ``sought``, the ``k`` rows of ``offered`` in its group with the nearest ``value``.

    ``value`` is a whole number; ties go to the smaller ``key``; null groups are
    equal.  Adds ``proximos``, an array of structs (distancia, key, carried
    columns), empty without candidates.

    All rows are sorted once by group and value, which tells how many
    candidates precede each row.  The nearest ones lie within 2k places before
    and k after, so candidates are gathered in small blocks by place, and a row
    meets that part of one block instead of its group.  Of equal values only the
    first k keys can be among the nearest, so the others are dropped beforehand.
    """
    group = F.struct(*groups).alias("_group")
    equal = Window.partitionBy("_group", value).orderBy(key)
    rows = offered.select(group, value, key, F.struct(*carry).alias("_dados")).withColumn(
        "_n", F.row_number().over(equal)).filter(F.col("_n") <= k).drop("_n")
    both = rows.withColumn("_offered", F.lit(True)).unionByName(
        sought.select(group, value, key).withColumn("_offered", F.lit(False)), allowMissingColumns=True)
    placed = counted_before(both, ["_group", value, "_offered", key], F.col("_offered"), "_place")
    # A row with p candidates before it may need those at places p - 2k + 1 to p + k - 1, from 0.
    block = lambda place: F.floor(place / F.lit(_BLOCK))
    blocks = F.sequence(block(F.greatest(F.col("_place") - k + 1, F.lit(0))), block(F.col("_place") + 2 * k - 1))
    offer = F.struct(F.col(value).alias("v"), F.col(key).alias("k"), F.col("_dados").alias("d"))
    gathered = placed.filter("_offered").select("_group", F.explode(blocks).alias("_block"), "_place", offer.alias("_offer")).groupBy(
        "_group", "_block").agg(F.sort_array(F.collect_list("_offer")).alias("_offers"), F.min("_place").alias("_first"))
    skipped = F.greatest(F.col("_place") - 2 * k + 1 - F.col("_first"), F.lit(0)).cast("int")
    near = F.transform(F.slice("_offers", skipped + 1, 3 * k - 1), lambda c: F.struct(
        F.abs(c["v"] - F.col(value)).alias("distancia"), c["k"].alias(key), *[c["d"][x].alias(x) for x in carry]))
    found = placed.filter("not _offered").select("_group", block(F.col("_place")).alias("_block"), "_place", value, key).join(
        gathered, ["_group", "_block"], "left")
    return found.select("_group.*", value, key, F.coalesce(F.slice(F.sort_array(near), 1, k), F.array()).alias("proximos"))


def comparable_cases(portfolio: DataFrame, k: int = 20) -> DataFrame:
    """Outcomes, mean cost and mean duration of the ``k`` closed cases nearest in claim to each open case.

    Only cases of the same type, area and court level with a claim and an
    outcome are compared.  An open case without a claim has none.
    """
    groups = ["tipo_processo", "area_juridica", "instancia"]
    cents = (money("valor_causa") * 100).cast("long").alias("centavos")
    # Stored, as open and closed cases are read several times below.
    cases = stored(portfolio.select(
        "chave", *groups, "status", "resultado_final", "valor_causa", "custo_total_processo", "duracao_dias", cents), "carteira")
    ended = closed_cases(cases).filter(F.col("resultado_final").isin(S.CLOSED_OUTCOMES) & (F.col("valor_causa") > 0)).withColumn(
        "custo", money("custo_total_processo"))
    found = nearest(open_cases(cases).filter("centavos <> 0"), ended, groups, "centavos", "chave", ["resultado_final", "custo", "duracao_dias"], k)
    none = open_cases(cases).filter("coalesce(centavos, 0) = 0").select("chave")
    near = found.select("chave", "proximos").unionByName(none, allowMissingColumns=True)
    every = F.coalesce("proximos", F.array())
    ended_as = lambda outcome: F.size(F.filter(every, lambda c: c["resultado_final"] == outcome)).cast("long")
    costs = F.filter(F.transform(every, lambda c: c["custo"]), lambda x: x.isNotNull())
    days = F.filter(F.transform(every, lambda c: c["duracao_dias"]), lambda x: x.isNotNull())
    mean = lambda values, zero: F.when(F.size(values) > 0, F.aggregate(
        values, F.lit(0).cast(zero), lambda a, x: (a + x).cast(zero)).cast("double") / F.size(values))
    return near.select(
        "chave", F.size(every).cast("long").alias("comparaveis"), ended_as(S.OUTCOME_WON).alias("ganhos"),
        ended_as(S.OUTCOME_LOST).alias("perdidos"), ended_as(S.OUTCOME_SETTLED).alias("acordos"),
        mean(costs, "decimal(38,2)").alias("custo_medio"), mean(days, "long").alias("duracao_media"))


def _sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE

    return PORTFOLIO_CTE + """,
aberto AS (SELECT * FROM portfolio WHERE status = 'Ativo'),
par AS (
  SELECT a.chave, c.resultado_final, c.custo_total_processo, c.duracao_dias,
         row_number() OVER (PARTITION BY a.chave
                            ORDER BY abs(c.valor_causa::DECIMAL(28,2) - a.valor_causa::DECIMAL(28,2)), c.chave) AS n
  FROM aberto a JOIN portfolio c
    ON c.status = 'Finalizado' AND c.resultado_final IN ('Ganho', 'Perdido', 'Acordo') AND c.valor_causa > 0
   AND a.valor_causa <> 0 AND a.tipo_processo IS NOT DISTINCT FROM c.tipo_processo
   AND a.area_juridica IS NOT DISTINCT FROM c.area_juridica AND a.instancia IS NOT DISTINCT FROM c.instancia
)
SELECT a.chave, count(p.n), count(*) FILTER (p.resultado_final = 'Ganho'),
       count(*) FILTER (p.resultado_final = 'Perdido'), count(*) FILTER (p.resultado_final = 'Acordo'),
       avg(p.custo_total_processo), avg(p.duracao_dias)
FROM aberto a LEFT JOIN (SELECT * FROM par WHERE n <= 20) p ON a.chave = p.chave
GROUP BY a.chave
"""


COMPARABLE_CASES_SQL = _sql()
