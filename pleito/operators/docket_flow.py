"""Which kind of docket movement follows which, how often and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.functions.columns import case_key
from pleito.operators.movements import DAY_MICROS, distinct_movements
from pleito.operators.ordering import numbered, with_previous
from pleito.operators.spelling import with_folded


def transitions(movements: DataFrame) -> DataFrame:
    """One row per step in a case's docket: (chave, de, para, micros).

    The first movement of a case follows null, and null follows its last.  A
    case of any size is spread over many tasks: all movements are sorted
    together, and only the borders between the tasks' ranges are looked up.
    """
    distinct = distinct_movements(movements, ["id_processo", "ocorrido_em", "tipo_andamento"])
    moves = with_folded(distinct, "tipo_andamento", "tipo").select(
        case_key().alias("chave"), F.unix_micros("ocorrido_em").alias("em"), "id_andamento", "tipo")
    order = ["chave", "em", "id_andamento"]
    same = F.col("anterior.chave") == F.col("chave")
    steps = with_previous(moves, order).select(
        "chave", F.when(same, F.col("anterior.tipo")).alias("de"), F.col("tipo").alias("para"),
        F.when(same, F.col("em") - F.col("anterior.em")).alias("micros"))
    last = moves.groupBy("chave").agg(F.max_by("tipo", F.struct("em", "id_andamento")).alias("de"))
    return steps.unionByName(last, allowMissingColumns=True)


def docket_flow(movements: DataFrame, shares: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Per pair of kinds: steps, cases with the step, mean days and exact percentiles of days.

    Percentiles are the times at the places that follow from each pair's
    count in one order of all times, so a common pair needs no task of its own.
    """
    steps = transitions(movements)
    pairs = steps.groupBy("de", "para", "chave").agg(F.count("*").alias("n"), F.sum(F.col("micros").cast("decimal(20,0)")).alias("soma")).groupBy(
        "de", "para").agg(F.sum("n").alias("transicoes"), F.count("*").alias("casos"), F.sum("soma").alias("soma"))
    placed = numbered(steps.filter("micros is not null").select(F.struct("de", "para").alias("par"), "micros"), ["par", "micros"])
    sizes = placed.groupBy("par").agg(F.min("lugar").alias("inicio"), F.count("*").alias("n"))
    at = lambda share: F.col("inicio") + F.ceil(F.col("n") * share / 100) - 1
    days = lambda micros: micros / F.lit(float(DAY_MICROS))
    times = placed.join(sizes, "par").filter(F.col("lugar").isin(*map(at, shares))).groupBy("par").agg(
        *[F.max(F.when(F.col("lugar") == at(s), days(F.col("micros")))).alias(f"dias_p{s}") for s in shares])
    times = times.select("par.*", *[f"dias_p{s}" for s in shares])
    mean = F.when(F.col("de").isNotNull() & F.col("para").isNotNull(), days(F.col("soma").cast("double")) / F.col("transicoes"))
    return pairs.withColumn("dias_medio", mean).join(times, ["de", "para"], "left").select(
        "de", "para", "transicoes", "casos", "dias_medio", *[f"dias_p{s}" for s in shares])


DOCKET_FLOW_SQL = """
WITH m AS (
  SELECT DISTINCT id_andamento, regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, ocorrido_em,
         lower(strip_accents(trim(tipo_andamento))) AS tipo
  FROM andamentos
),
passo AS (
  SELECT chave, lag(tipo) OVER w AS de, tipo AS para,
         date_diff('microsecond', lag(ocorrido_em) OVER w, ocorrido_em) / 86400000000.0 AS dias
  FROM m WINDOW w AS (PARTITION BY chave ORDER BY ocorrido_em, id_andamento)
  UNION ALL
  SELECT chave, max_by(tipo, (ocorrido_em, id_andamento)), NULL, NULL FROM m GROUP BY chave
)
SELECT de, para, count(*), count(DISTINCT chave), avg(dias),
       quantile_disc(dias, 0.5), quantile_disc(dias, 0.9)
FROM passo GROUP BY de, para
"""
