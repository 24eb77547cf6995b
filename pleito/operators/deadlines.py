"""Reply deadlines that court publications start, and whether a filing met them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito.functions.columns import case_key, utc_date
from pleito.operators.movements import distinct_movements
from pleito.operators.ordering import last_seen
from pleito.operators.spelling import with_folded

PUBLICATION = "publicacao"
ANSWERS = ["juntada de peticao", "recurso interposto"]


def working_day(start: str, n: int, holidays: list[dt.date]) -> Column:
    """The ``n``-th day after ``start`` that is no Saturday, Sunday or holiday."""
    days = F.sequence(F.date_add(start, 1), F.date_add(start, 2 * n + 7 + 3 * len(holidays)))
    free = F.array(*map(F.lit, holidays)).cast("array<date>")
    return F.element_at(F.filter(days, lambda d: (F.weekday(d) < 5) & ~F.array_contains(free, d)), n)


def deadline_control(movements: DataFrame, as_of: dt.date, days: int = 15, holidays: list[dt.date] | None = None) -> DataFrame:
    """One row per publication up to ``as_of``: its deadline, the first filing after it, and the state of both.

    The filing is carried back over the whole feed in docket order, so a case
    with very many movements is no burden to one task.
    """
    past = distinct_movements(movements, ["id_processo", "ocorrido_em", "tipo_andamento"]).filter(utc_date("ocorrido_em") <= F.lit(as_of))
    kinds = with_folded(past, "tipo_andamento", "tipo").filter(F.col("tipo").isin(PUBLICATION, *ANSWERS)).select(
        case_key().alias("chave"), "ocorrido_em", "id_andamento", "tipo")
    filing = F.when(F.col("tipo").isin(ANSWERS), F.struct("chave", utc_date("ocorrido_em").alias("dia")))
    seen = last_seen(kinds, ["chave", F.desc("ocorrido_em"), F.desc("id_andamento")], filing, "resposta")
    found = seen.filter(F.col("tipo") == PUBLICATION).select(
        "id_andamento", "chave", utc_date("ocorrido_em").alias("publicado_em"),
        F.when(F.col("resposta.chave") == F.col("chave"), F.col("resposta.dia")).alias("respondido_em"))
    due, answered = F.col("prazo_em"), F.col("respondido_em")
    state = (F.when(answered <= due, "cumprido").when(answered > due, "atrasado")
             .when(due >= F.lit(as_of), "aberto").otherwise("vencido"))
    return found.withColumn("prazo_em", working_day("publicado_em", days, holidays or [])).select(
        "id_andamento", "chave", "publicado_em", "prazo_em", "respondido_em", state.alias("situacao"))


DEADLINE_CONTROL_SQL = """
WITH m AS (
  SELECT DISTINCT id_andamento, regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, ocorrido_em,
         lower(strip_accents(trim(tipo_andamento))) AS tipo
  FROM andamentos WHERE ocorrido_em::TIMESTAMP::DATE <= DATE '2024-06-30'
),
r AS (
  SELECT *, min(CASE WHEN tipo IN ('juntada de peticao', 'recurso interposto') THEN ocorrido_em END) OVER (
              PARTITION BY chave ORDER BY ocorrido_em, id_andamento
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)::TIMESTAMP::DATE AS resposta,
         ocorrido_em::TIMESTAMP::DATE AS dia
  FROM m
),
p AS (
  SELECT *, list_filter(generate_series(dia + INTERVAL 1 DAY, dia + INTERVAL 40 DAY, INTERVAL 1 DAY),
                        lambda d: isodow(d) < 6)[15]::DATE AS prazo
  FROM r WHERE tipo = 'publicacao'
)
SELECT id_andamento, chave, dia, prazo, resposta,
       CASE WHEN resposta <= prazo THEN 'cumprido' WHEN resposta > prazo THEN 'atrasado'
            WHEN prazo >= DATE '2024-06-30' THEN 'aberto' ELSE 'vencido' END
FROM p
"""
