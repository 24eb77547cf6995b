"""Batch reports over the docket-movement feed (``andamentos``).

The feed redelivers some messages; a redelivery repeats the movement id and
every column, so distinct movements are rows distinct on ``id_andamento``.
Each report projects its few columns before removing repeats, so the
deduplicating shuffle never carries the long free-text column.

One mass action holds about a tenth of all movements.  Reports that order a
case's movements therefore aggregate first to (case, time chunk) rows, whose
number per case is bounded by the time span, instead of sorting a case's
movements in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import utc_date

DAY_MICROS = 86_400_000_000


def distinct_movements(movements: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct movements projected to ``cols`` (``id_andamento`` is always kept).

    A redelivery repeats every column, so the distinct projected rows are the
    distinct movements; grouping on the projected columns keeps the
    deduplication a hash aggregate.
    """
    if cols is not None:
        keep = ["id_andamento"] + [c for c in cols if c != "id_andamento"]
        movements = movements.select(*keep)
    return movements.distinct()


def busiest_cases(movements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cases with the most distinct movements, ties by case number.

    ``share`` divides by all distinct movements, given to the ranking as a
    scalar subquery.  The top-k is a bounded ``TakeOrderedAndProject``.
    """
    distinct = distinct_movements(movements, ["id_processo"])
    per_case = distinct.groupBy("id_processo").agg(F.count(F.lit(1)).alias("n_andamentos"))
    total = per_case.agg(F.sum("n_andamentos").cast("double").alias("n"))
    top = per_case.orderBy(F.col("n_andamentos").desc(), F.col("id_processo").asc()).limit(k)
    w = Window.orderBy(F.col("n_andamentos").desc(), F.col("id_processo").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("posicao"),
        "id_processo",
        "n_andamentos",
        (F.col("n_andamentos") / total.scalar()).alias("share"),
    )


def case_timeline(movements: DataFrame, chunk_days: int = 30) -> DataFrame:
    """Each case's ordered movement kinds with first and last dates, uncapped.

    Movements are sorted into lists per (case, time chunk) in parallel; the
    per-case step only concatenates the chunk lists in chunk order, so even
    the mass action's list is built without one task sorting it.
    """
    d = distinct_movements(movements, ["id_processo", "ocorrido_em", "tipo_andamento"])
    chunk = F.floor(F.unix_micros("ocorrido_em") / F.lit(chunk_days * DAY_MICROS))
    entry = F.struct(F.col("ocorrido_em"), F.col("id_andamento"), F.col("tipo_andamento"))
    chunks = d.groupBy("id_processo", chunk.alias("_chunk")).agg(
        F.array_sort(F.collect_list(entry)).alias("_items"),
        F.min("ocorrido_em").alias("_first"),
        F.max("ocorrido_em").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_case = chunks.groupBy("id_processo").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", F.col("_items").alias("_items")))).alias("_parts"),
        F.min("_first").alias("primeiro"),
        F.max("_last").alias("ultimo"),
        F.sum("_n").alias("n_andamentos"),
    )
    tipos = F.flatten(F.transform("_parts", lambda p: F.transform(p["_items"],
                                                                   lambda e: e["tipo_andamento"])))
    return per_case.select("id_processo", tipos.alias("tipos"), "primeiro", "ultimo",
                           F.col("n_andamentos").cast("bigint").alias("n_andamentos"))


STAGE_KINDS = ("Distribuição", "Sentença", "Trânsito em Julgado")


def stage_durations(movements: DataFrame, kinds: tuple[str, str, str] = STAGE_KINDS) -> DataFrame:
    """Days from filing to judgment and from judgment to final judgment, per case.

    Uses the UTC date of the earliest movement of each kind (compared
    exactly).  Minimums are unaffected by redeliveries, so no deduplication
    is needed; one hash aggregate does the work.
    """
    filing, judgment, final = kinds
    t = F.col("tipo_andamento")
    firsts = movements.filter(t.isin(*kinds)).groupBy("id_processo").agg(
        F.min(F.when(t == filing, F.col("ocorrido_em"))).alias("_f"),
        F.min(F.when(t == judgment, F.col("ocorrido_em"))).alias("_s"),
        F.min(F.when(t == final, F.col("ocorrido_em"))).alias("_t"),
    )
    return firsts.filter(F.col("_f").isNotNull()).select(
        "id_processo",
        F.datediff(utc_date("_s"), utc_date("_f")).alias("dias_ate_sentenca"),
        F.datediff(utc_date("_t"), utc_date("_s")).alias("dias_sentenca_transito"),
    )


def session_chunks(distinct: DataFrame, gap_days: int = 30) -> DataFrame:
    """Distinct movements summarised per (case, chunk of ``gap_days``).

    Two movements in one chunk are less than the gap apart, so a chunk never
    splits across sessions.  Output: ``id_processo``, ``_chunk``, ``_first``,
    ``_last``, ``_n``.
    """
    chunk = F.floor(F.unix_micros("ocorrido_em") / F.lit(gap_days * DAY_MICROS)).cast("bigint")
    return distinct.groupBy("id_processo", chunk.alias("_chunk")).agg(
        F.min("ocorrido_em").alias("_first"),
        F.max("ocorrido_em").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )


def sessions_from_chunks(chunks: DataFrame, gap_days: int = 30) -> DataFrame:
    """Bursts of activity from chunk summaries: a new session starts after a quiet gap.

    A gap of exactly ``gap_days`` stays in the session.  The window orders a
    case's chunks, at most one per ``gap_days`` of its history.
    """
    w = Window.partitionBy("id_processo").orderBy("_chunk")
    gap = F.unix_micros("_first") - F.lag(F.unix_micros("_last")).over(w)
    starts = chunks.withColumn(
        "_new", F.when(gap.isNull() | (gap > F.lit(gap_days * DAY_MICROS)), 1).otherwise(0))
    running = Window.partitionBy("id_processo").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("_session", F.sum("_new").over(running))
    return numbered.groupBy("id_processo", "_session").agg(
        F.min("_first").alias("inicio"),
        F.max("_last").alias("fim"),
        F.sum("_n").cast("bigint").alias("n_andamentos"),
    ).drop("_session")


def movement_sessions(movements: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each case's movements grouped into bursts separated by more than ``gap_days``."""
    d = distinct_movements(movements, ["id_processo", "ocorrido_em"])
    return sessions_from_chunks(session_chunks(d, gap_days), gap_days)


LATENESS_DAYS = 30


def lateness_micros(days: int = LATENESS_DAYS):
    return F.lit(days * DAY_MICROS)


def is_late(days: int = LATENESS_DAYS):
    """Predicate: the feed received the movement more than ``days`` after it happened."""
    return (F.unix_micros("registrado_em") - F.unix_micros("ocorrido_em")) > lateness_micros(days)


def daily_counts(distinct: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Movements per UTC day and kind, counting only those at most ``days`` late."""
    on_time = distinct.filter(~is_late(days))
    return on_time.groupBy(utc_date("ocorrido_em").alias("dia"), "tipo_andamento").agg(
        F.count(F.lit(1)).alias("n_andamentos"))


def late_movements(distinct: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Movements received more than ``days`` after they happened, with whole days late."""
    late = distinct.filter(is_late(days))
    atraso = F.floor((F.unix_micros("registrado_em") - F.unix_micros("ocorrido_em"))
                     / F.lit(DAY_MICROS)).cast("bigint")
    return late.select("id_andamento", "id_processo", "ocorrido_em", "registrado_em",
                       atraso.alias("atraso_dias"))


def current_status(distinct: DataFrame) -> DataFrame:
    """Each case's latest status and outcome by event time, and its movement count.

    The latest movement is the one with the greatest (``ocorrido_em``,
    ``id_andamento``) among those setting a status (or an outcome), so arrival
    order never matters.
    """
    with_status = F.when(F.col("status_apos").isNotNull(),
                         F.struct(F.col("ocorrido_em").alias("o"), F.col("id_andamento").alias("i")))
    with_result = F.when(F.col("resultado").isNotNull(),
                         F.struct(F.col("ocorrido_em").alias("o"), F.col("id_andamento").alias("i")))
    agg = distinct.groupBy("id_processo").agg(
        F.max_by(F.struct("status_apos", "ocorrido_em"), with_status).alias("_s"),
        F.max_by(F.col("resultado"), with_result).alias("resultado_atual"),
        F.count(F.lit(1)).alias("n_andamentos"),
    )
    return agg.select(
        "id_processo",
        F.col("_s.status_apos").alias("status_atual"),
        F.col("_s.ocorrido_em").alias("status_desde"),
        "resultado_atual",
        "n_andamentos",
    )


BUSIEST_CASES_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo FROM andamentos),
c AS (SELECT id_processo, count(*) AS n FROM d GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, id_processo)::INTEGER AS posicao, id_processo,
       n::BIGINT AS n_andamentos, n::DOUBLE / (SELECT count(*) FROM d) AS share
FROM c ORDER BY n DESC, id_processo LIMIT 10
"""

STAGE_DURATIONS_SQL = """
WITH f AS (
  SELECT id_processo,
         min(ocorrido_em) FILTER (WHERE tipo_andamento = 'Distribuição') AS f,
         min(ocorrido_em) FILTER (WHERE tipo_andamento = 'Sentença') AS s,
         min(ocorrido_em) FILTER (WHERE tipo_andamento = 'Trânsito em Julgado') AS t
  FROM andamentos GROUP BY 1
)
SELECT id_processo,
       datediff('day', (f AT TIME ZONE 'UTC')::DATE, (s AT TIME ZONE 'UTC')::DATE)::INTEGER AS dias_ate_sentenca,
       datediff('day', (s AT TIME ZONE 'UTC')::DATE, (t AT TIME ZONE 'UTC')::DATE)::INTEGER AS dias_sentenca_transito
FROM f WHERE f IS NOT NULL
"""

DAILY_MOVEMENT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (descricao) FROM andamentos)
SELECT (ocorrido_em AT TIME ZONE 'UTC')::DATE AS dia, tipo_andamento, count(*)::BIGINT AS n_andamentos
FROM d WHERE epoch_us(registrado_em) - epoch_us(ocorrido_em) <= 30 * 86400000000
GROUP BY ALL
"""

LATE_MOVEMENTS_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo, ocorrido_em, registrado_em FROM andamentos)
SELECT id_andamento, id_processo, ocorrido_em, registrado_em,
       floor((epoch_us(registrado_em) - epoch_us(ocorrido_em)) / 86400000000)::BIGINT AS atraso_dias
FROM d WHERE epoch_us(registrado_em) - epoch_us(ocorrido_em) > 30 * 86400000000
"""

MOVEMENT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo, ocorrido_em FROM andamentos),
g AS (
  SELECT *, CASE WHEN lag(ocorrido_em) OVER w IS NULL
                   OR epoch_us(ocorrido_em) - epoch_us(lag(ocorrido_em) OVER w) > 30 * 86400000000
                 THEN 1 ELSE 0 END AS new_s
  FROM d WINDOW w AS (PARTITION BY id_processo ORDER BY ocorrido_em, id_andamento)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY id_processo ORDER BY ocorrido_em, id_andamento
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT id_processo, min(ocorrido_em) AS inicio, max(ocorrido_em) AS fim, count(*)::BIGINT AS n_andamentos
FROM s GROUP BY id_processo, sid
"""

CURRENT_STATUS_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo, ocorrido_em, status_apos, resultado FROM andamentos)
SELECT id_processo,
       arg_max(status_apos, (ocorrido_em, id_andamento)) FILTER (WHERE status_apos IS NOT NULL) AS status_atual,
       arg_max(ocorrido_em, (ocorrido_em, id_andamento)) FILTER (WHERE status_apos IS NOT NULL) AS status_desde,
       arg_max(resultado, (ocorrido_em, id_andamento)) FILTER (WHERE resultado IS NOT NULL) AS resultado_atual,
       count(*)::BIGINT AS n_andamentos
FROM d GROUP BY id_processo
"""


def status_mismatches(status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cases whose latest movement status disagrees with their latest extract.

    ``status`` is :func:`current_status` output (by case number); it is
    re-keyed by the digits of the number and, where two number formats meet,
    the latest status wins.  Only cases with both a movement status and an
    extract are compared.  A mismatch points at a source system that has not
    caught up with the court.
    """
    from pleito.functions.columns import case_key

    by_key = (status.filter(F.col("status_atual").isNotNull())
              .groupBy(case_key("id_processo").alias("chave"))
              .agg(F.max_by(F.struct("status_atual", "status_desde"), F.col("status_desde"))
                   .alias("_s")))
    extract = snapshot.select("chave", F.col("status").alias("status_extrato"), "extraido_em")
    j = by_key.join(extract, "chave")
    return j.select("chave", "status_extrato", F.col("_s.status_atual").alias("status_andamento"),
                    F.col("_s.status_desde").alias("status_desde"), "extraido_em").filter(
        ~F.col("status_extrato").eqNullSafe(F.col("status_andamento")))


STATUS_MISMATCHES_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo, ocorrido_em, status_apos FROM andamentos
           WHERE status_apos IS NOT NULL),
m AS (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave,
         arg_max(status_apos, (ocorrido_em, id_andamento)) AS status_andamento,
         max(ocorrido_em) AS status_desde
  FROM d GROUP BY 1
), s AS (
  SELECT * FROM (
    SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, status, extraido_em,
           row_number() OVER (PARTITION BY regexp_replace(id_processo, '[^0-9]', '', 'g')
                              ORDER BY extraido_em DESC, carregado_em DESC) AS rn
    FROM processos) WHERE rn = 1
)
SELECT m.chave, s.status AS status_extrato, m.status_andamento, m.status_desde, s.extraido_em
FROM m JOIN s ON m.chave = s.chave
WHERE s.status IS DISTINCT FROM m.status_andamento
"""

CASE_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT id_andamento, id_processo, ocorrido_em, tipo_andamento FROM andamentos)
SELECT id_processo, list(tipo_andamento ORDER BY ocorrido_em, id_andamento) AS tipos,
       min(ocorrido_em) AS primeiro, max(ocorrido_em) AS ultimo, count(*)::BIGINT AS n_andamentos
FROM d GROUP BY id_processo
"""


AGE_BANDS = [(30, "0-30"), (90, "31-90"), (180, "91-180")]
NO_MOVEMENT = "sem_andamento"


def open_case_aging(cases: DataFrame, movements: DataFrame, as_of) -> DataFrame:
    """Open cases per owner by days since their last docket movement at ``as_of``.

    Movements are reduced to one latest date per case key before the join,
    so the join meets one row per case on each side.  Cases without any
    movement by then fall in ``sem_andamento``.
    """
    from pleito.functions.columns import case_key

    past = movements.filter(utc_date("ocorrido_em") <= F.lit(as_of))
    last = past.groupBy(case_key("id_processo").alias("chave")).agg(
        F.max("ocorrido_em").alias("_last"))
    open_rows = cases.filter(F.col("status") == S.STATUS_OPEN).select("chave", "responsavel_interno")
    j = open_rows.join(last, "chave", "left")
    idade = F.datediff(F.lit(as_of), utc_date("_last"))
    band = F.when(F.col("_last").isNull(), F.lit(NO_MOVEMENT))
    for limit, label in AGE_BANDS:
        band = band.when(idade <= limit, label)
    band = band.otherwise("181+")
    return j.groupBy("responsavel_interno", band.alias("faixa")).agg(
        F.count(F.lit(1)).alias("casos"))


SETTLEMENT_KIND = "Acordo Homologado"


def settlement_ratios(cases: DataFrame, movements: DataFrame) -> DataFrame:
    """Settled amount over claim value for settled cases, per practice area.

    The settled amount is the ``valor`` of a case's latest ``Acordo
    Homologado`` movement carrying an amount (latest by time, then id).
    Settled cases are closed cases of the current portfolio with outcome
    ``Acordo`` and a positive claim.
    """
    from pleito.functions.columns import case_key, exact_mean, money

    amounts = (movements.filter((F.col("tipo_andamento") == SETTLEMENT_KIND)
                                & F.col("valor").isNotNull() & ~F.isnan("valor"))
               .groupBy(case_key("id_processo").alias("chave"))
               .agg(F.max_by("valor", F.struct("ocorrido_em", "id_andamento")).alias("_acordo")))
    settled = cases.filter((F.col("status") == S.STATUS_CLOSED)
                           & (F.col("resultado_final") == S.OUTCOME_SETTLED)
                           & (F.col("valor_causa") > 0)).select("chave", "area_juridica",
                                                                "valor_causa")
    j = settled.join(amounts, "chave")
    return j.groupBy("area_juridica").agg(
        F.count(F.lit(1)).alias("acordos"),
        exact_mean(F.col("_acordo") / F.col("valor_causa")).alias("razao_media"),
        (F.sum(money("_acordo")).cast("double") / F.sum(money("valor_causa")).cast("double"))
        .alias("razao_agregada"),
    )


def _aging_sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE

    return PORTFOLIO_CTE + """
, last AS (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, max(ocorrido_em) AS l
  FROM andamentos WHERE ocorrido_em::TIMESTAMP::DATE <= DATE '2024-06-30' GROUP BY 1
), j AS (
  SELECT p.responsavel_interno,
         datediff('day', (last.l AT TIME ZONE 'UTC')::DATE, DATE '2024-06-30') AS idade,
         last.l IS NULL AS sem
  FROM portfolio p LEFT JOIN last ON p.chave = last.chave
  WHERE p.status = 'Ativo'
)
SELECT responsavel_interno,
       CASE WHEN sem THEN 'sem_andamento' WHEN idade <= 30 THEN '0-30' WHEN idade <= 90 THEN '31-90'
            WHEN idade <= 180 THEN '91-180' ELSE '181+' END AS faixa,
       count(*)::BIGINT AS casos
FROM j GROUP BY ALL
"""


def _settlement_sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE

    return PORTFOLIO_CTE + """
, a AS (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave,
         arg_max(valor, (ocorrido_em, id_andamento)) AS acordo
  FROM andamentos
  WHERE tipo_andamento = 'Acordo Homologado' AND valor IS NOT NULL AND NOT isnan(valor)
  GROUP BY 1
)
SELECT p.area_juridica, count(*)::BIGINT AS acordos,
       sum((a.acordo / p.valor_causa)::VARCHAR::DECIMAL(38,18))::DOUBLE / count(*) AS razao_media,
       sum(a.acordo::VARCHAR::DECIMAL(38,2))::DOUBLE
         / sum(p.valor_causa::VARCHAR::DECIMAL(38,2))::DOUBLE AS razao_agregada
FROM portfolio p JOIN a ON p.chave = a.chave
WHERE p.status = 'Finalizado' AND p.resultado_final = 'Acordo' AND p.valor_causa > 0
GROUP BY p.area_juridica
"""


OPEN_CASE_AGING_SQL = _aging_sql()
SETTLEMENT_RATIOS_SQL = _settlement_sql()
