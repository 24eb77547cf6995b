"""Case history from successive extracts: status versions and current-state upserts.

Versions are derived with windows partitioned by case key; a case has a few
snapshots, so no window partition grows with the data.  Merging new extracts
recomputes only the cases they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import case_key
from pleito.operators.clean import to_silver
from pleito.operators.snapshot import latest_by_key

HISTORY_COLUMNS = ["chave", "valido_de", "valido_ate", "status", "resultado_final", "atual"]


DAY_MICROS = 86_400_000_000


def status_versions(bronze: DataFrame, chunk_days: int = 7) -> DataFrame:
    """Versions of each case's (status, outcome) with validity intervals.

    Distinct snapshots per case key are ordered by extraction time;
    consecutive snapshots with equal (status, outcome), nulls equal, form one
    version.  ``valido_ate`` is the next version's start (null for the
    current one, flagged ``atual``).

    Snapshots are ordered within (case, ``chunk_days`` window) groups, and
    only per-chunk summaries are ordered per case, so a case with a very long
    history is spread over many tasks instead of sorted in one.
    """
    snaps = (bronze.select(case_key("id_processo").alias("chave"), "extraido_em", "carregado_em",
                           "status", "resultado_final")
             .groupBy("chave", "extraido_em", "status", "resultado_final")
             .agg(F.min("carregado_em").alias("carregado_em")))
    chunk = F.floor(F.unix_micros("extraido_em") / F.lit(chunk_days * DAY_MICROS)).cast("bigint")
    item = F.struct("extraido_em", "carregado_em", "status", "resultado_final")
    per_chunk = snaps.groupBy("chave", chunk.alias("_k")).agg(
        F.array_sort(F.collect_list(item)).alias("_items"))

    def mark(x, i):
        prev = F.when(i > 0, F.element_at(F.col("_items"), i))
        same = (x["status"].eqNullSafe(prev["status"])
                & x["resultado_final"].eqNullSafe(prev["resultado_final"]))
        return F.struct(x["extraido_em"].alias("e"), x["carregado_em"].alias("c"),
                        x["status"].alias("st"), x["resultado_final"].alias("rs"),
                        (i == 0).alias("head"), ((i == 0) | ~same).alias("start"))

    w_chunks = Window.partitionBy("chave").orderBy("_k")
    last = F.element_at(F.col("_items"), -1)
    summarised = per_chunk.select(
        "chave", "_k", F.transform("_items", mark).alias("_marks"),
        F.lag(last).over(w_chunks).alias("_prev"))
    marks = summarised.select("chave", "_k", "_prev", F.explode("_marks").alias("m"))
    carried = (F.col("_prev").isNotNull()
               & F.col("m.st").eqNullSafe(F.col("_prev.status"))
               & F.col("m.rs").eqNullSafe(F.col("_prev.resultado_final")))
    starts = marks.filter(F.col("m.start") & ~(F.col("m.head") & carried)).select(
        "chave", "_k", F.col("m.e").alias("valido_de"), F.col("m.c").alias("_c"),
        F.col("m.st").alias("status"), F.col("m.rs").alias("resultado_final"))
    firsts = starts.groupBy("chave", "_k").agg(F.min("valido_de").alias("_first"))
    following = firsts.select(
        "chave", "_k", F.lead("_first").over(w_chunks).alias("_next_chunk"))
    w_in = Window.partitionBy("chave", "_k").orderBy("valido_de", "_c")
    nxt = F.coalesce(F.lead("valido_de").over(w_in), F.col("_next_chunk"))
    return starts.join(following, ["chave", "_k"]).select(
        "chave", "valido_de", nxt.alias("valido_ate"), "status", "resultado_final",
        nxt.isNull().alias("atual"))


def merge_status_history(history: DataFrame, bronze: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History after new extracts land: touched cases are recomputed, others kept.

    ``bronze`` holds every snapshot including ``new_rows``.  The previous
    current version of a touched case is closed by the recomputation.
    """
    touched = new_rows.select(case_key("id_processo").alias("chave")).distinct()
    kept = history.join(touched, "chave", "left_anti")
    affected = bronze.join(touched, case_key("id_processo") == touched["chave"], "left_semi")
    return kept.unionByName(status_versions(affected).select(*HISTORY_COLUMNS))


def current_state(rows: DataFrame, as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Current-state silver per case key from bronze-shaped rows, with ``extraido_em``.

    The newest extraction wins (ties: the latest landing), whatever order the
    rows arrived in, so applying batches in any order or twice converges.
    """
    latest = latest_by_key(rows.select(*S.BRONZE_COLUMNS), case_key("id_processo"),
                           ["extraido_em", "carregado_em"])
    silver = to_silver(latest, as_of, keep=["chave"])
    return silver.join(latest.select("chave", "extraido_em"), "chave")


STATUS_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (chave, extraido_em, status, resultado_final)
         chave, extraido_em, carregado_em, status, resultado_final
  FROM (SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, * FROM processos)
), c AS (
  SELECT *, row_number() OVER w = 1
            OR status IS DISTINCT FROM lag(status) OVER w
            OR resultado_final IS DISTINCT FROM lag(resultado_final) OVER w AS start
  FROM s WINDOW w AS (PARTITION BY chave ORDER BY extraido_em, carregado_em)
)
SELECT chave, extraido_em AS valido_de,
       lead(extraido_em) OVER (PARTITION BY chave ORDER BY extraido_em, carregado_em) AS valido_ate,
       status, resultado_final,
       lead(extraido_em) OVER (PARTITION BY chave ORDER BY extraido_em, carregado_em) IS NULL AS atual
FROM c WHERE start
"""


def _upsert_sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE

    cols = ", ".join(["p.chave"] + [f"p.{c}" for c in S.SILVER_COLUMNS] + ["s.extraido_em"])
    return PORTFOLIO_CTE + f"SELECT {cols} FROM portfolio p JOIN snap s ON p.chave = s.chave"


SILVER_UPSERT_SQL = _upsert_sql()
