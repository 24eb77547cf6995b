"""Analyses of the current portfolio (each case once, at its latest extract).

Inputs are silver rows keyed by ``chave`` (see
:func:`pleito.operators.snapshot.portfolio`).  Text keys are compared as
stored and a null key is its own group.  Running totals and quantiles are
computed over pre-aggregated rows (one per distinct duration or month), and
per-group top-k uses a partial group limit before the shuffle, so a group
holding a third of all cases never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import (
    case_key,
    count_if,
    exact_mean,
    half_up,
    money_mean,
    money_stddev_pop,
    money_sum,
    month_start,
    pct_of,
)
from pleito.operators.clean import closed_cases, open_cases
from pleito.operators.sql_reference import PORTFOLIO_CTE, msum, rnd



def _closed() -> Column:
    return F.col("status") == S.STATUS_CLOSED


def firm_scorecard(cases: DataFrame, by: str = "escritorio_externo") -> DataFrame:
    """One row per firm: caseload, closed cases, win rate, mean days, total cost.

    ``taxa_ganho`` is ``100 * wins / closed`` rounded half up; the mean days
    is the row mean over closed rows; both are null without closed rows.
    """
    agg = cases.groupBy(by).agg(
        F.count(F.lit(1)).alias("casos"),
        count_if(_closed()).alias("encerrados"),
        count_if(_closed() & (F.col("resultado_final") == S.OUTCOME_WON)).alias("_won"),
        F.sum(F.when(_closed(), F.col("duracao_dias"))).alias("_days"),
        money_sum("custo_total_processo").alias("_cost"),
    )
    has_closed = F.col("encerrados") > 0
    return agg.select(
        by,
        "casos",
        "encerrados",
        pct_of("_won", "encerrados", scale_first=True).alias("taxa_ganho"),
        F.when(has_closed, half_up(F.col("_days").cast("double") / F.col("encerrados")))
        .alias("tempo_medio_dias"),
        half_up(F.col("_cost")).alias("custo_total"),
    )


def owner_open_caseload(cases: DataFrame, by: str = "responsavel_interno") -> DataFrame:
    """Open cases, claim value at stake and high-risk open cases per in-house lawyer."""
    return open_cases(cases).groupBy(by).agg(
        F.count(F.lit(1)).alias("abertos"),
        half_up(money_sum("valor_causa")).alias("valor_em_jogo"),
        count_if(F.col("risco_inicial").isin(*S.HIGH_RISK)).alias("alto_risco"),
    )


def filings_by_month(cases: DataFrame, by: str = "tipo_processo") -> DataFrame:
    """New cases per filing month and ``by``; cases without a filing date left out."""
    return (
        cases.filter(F.col("data_distribuicao").isNotNull())
        .groupBy(month_start("data_distribuicao").alias("mes"), by)
        .agg(F.count(F.lit(1)).alias("casos"))
    )


def open_backlog_by_month(cases: DataFrame,
                          as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Cases open at each month end, from the first filing month to the as-of month.

    A case counts from its filing month until the month it closed (closed
    status and an end date).  Each case contributes +1 at its filing month
    and -1 at the later of its filing and end months; the counts are a running
    sum over one row per month, so the work is a single aggregate to months.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    last = F.trunc(F.lit(as_of), "month")
    filed = cases.filter(F.col("data_distribuicao").isNotNull())
    start_m = month_start("data_distribuicao")
    end_m = F.greatest(start_m, month_start("data_fim_processo"))
    closes = _closed() & F.col("data_fim_processo").isNotNull()
    deltas = filed.select(
        F.explode(
            F.array(
                F.struct(start_m.alias("m"), F.lit(1).alias("d")),
                F.when(closes, F.struct(end_m.alias("m"), F.lit(-1).alias("d"))),
            )
        ).alias("e")
    ).filter(F.col("e").isNotNull()).select("e.m", "e.d")
    per_month = deltas.groupBy("m").agg(F.sum("d").cast("bigint").alias("d"))
    # Closing deltas never precede their filing month, so the earliest month
    # with a delta is the earliest filing month; reusing the monthly table
    # keeps the portfolio computed once.
    first = per_month.agg(F.min("m").alias("first"))
    span = F.when(F.col("first") <= last,
                  F.sequence(F.col("first"), last, F.expr("INTERVAL 1 MONTH")))
    months = first.select(F.explode(span).alias("m"))
    # One row per month: the ordered running sum is bounded by the month count.
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backlog = (
        months.join(per_month, "m", "left")
        .select("m", F.coalesce(F.col("d"), F.lit(0)).alias("d"))
        .select(F.last_day("m").alias("fim_mes"), F.sum("d").over(w).cast("bigint").alias("abertos"))
    )
    # Deltas of months before the first listed month cannot exist (the first
    # month is the earliest filing), so the running sum starts from zero.
    return backlog


def _quantile_fraction(q: float) -> Fraction:
    return Fraction(str(q))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    qs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles: the smallest v with at least q * n values <= v.

    Values are first counted per (keys, value), then a running count per key
    over the distinct values finds each rank; the comparison uses exact
    fractions (``cum * den >= num * n``).  Work per key is bounded by its
    number of distinct values, not its row count.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, value,
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs = [F.first("_n").alias("n")]
    for name, q in qs.items():
        fr = _quantile_fraction(q)
        hit = F.col("_cum") * F.lit(fr.denominator) >= F.col("_n") * F.lit(fr.numerator)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def duration_quantiles(cases: DataFrame, keys: tuple[str, ...] = ("tipo_processo", "instancia"),
                       qs: dict[str, float] | None = None) -> DataFrame:
    """Exact median and 90th percentile of closed-case duration per ``keys``."""
    qs = {"p50": 0.5, "p90": 0.9} if qs is None else qs
    out = exact_quantiles(closed_cases(cases), list(keys), "duracao_dias", qs)
    return out.select(*keys, F.col("n").cast("bigint").alias("n"),
                      *[F.col(k).cast("int").alias(k) for k in qs])


def approx_duration_quantiles(cases: DataFrame,
                              keys: tuple[str, ...] = ("tipo_processo", "instancia"),
                              qs: dict[str, float] | None = None,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with bounded memory per group, in one pass.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most ``n / accuracy``; returned values occur in the group.
    """
    qs = {"p50": 0.5, "p90": 0.9} if qs is None else qs
    pct = F.percentile_approx("duracao_dias", list(qs.values()), accuracy)
    out = (
        closed_cases(cases).filter(F.col("duracao_dias").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    )
    return out.select(*keys, "n", *[F.col("_q")[i].cast("int").alias(k)
                                     for i, k in enumerate(qs)])


def survival_curve(cases: DataFrame, by: str = "tipo_processo") -> DataFrame:
    """Kaplan-Meier curve of time to resolution per ``by``.

    Rows with a non-negative duration take part; closed rows are events at
    their duration, the others censored there.  Rows are first counted per
    (group, duration); the at-risk counts and the running product are windows
    over those counts, whose size is bounded by the number of distinct
    durations.
    """
    base = cases.filter(F.col("duracao_dias").isNotNull() & (F.col("duracao_dias") >= 0))
    counts = base.groupBy(by, F.col("duracao_dias").alias("t")).agg(
        F.count(F.lit(1)).alias("_rows"),
        count_if(_closed()).alias("eventos"),
    )
    w_risk = Window.partitionBy(by).orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("em_risco", F.sum("_rows").over(w_risk))
    events = at_risk.filter(F.col("eventos") > 0)
    w_surv = Window.partitionBy(by).orderBy("t").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    factor = F.lit(1.0) - F.col("eventos").cast("double") / F.col("em_risco")
    return events.select(
        by,
        F.col("t").cast("int").alias("t"),
        F.col("em_risco").cast("bigint").alias("em_risco"),
        F.col("eventos").cast("bigint").alias("eventos"),
        F.product(factor).over(w_surv).alias("sobrevivencia"),
    )


def outcome_rates_rollup(cases: DataFrame) -> DataFrame:
    """Win, settlement and loss rates of closed cases by type and area, by type, overall.

    A rollup tags each level with ``grouping_id``, so a real null area at the
    finest level stays distinct from the subtotal's null.
    """
    agg = (
        closed_cases(cases)
        .rollup("tipo_processo", "area_juridica")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("encerrados"),
            count_if(F.col("resultado_final") == S.OUTCOME_WON).alias("_w"),
            count_if(F.col("resultado_final") == S.OUTCOME_SETTLED).alias("_s"),
            count_if(F.col("resultado_final") == S.OUTCOME_LOST).alias("_l"),
        )
    )
    nivel = (F.when(F.col("_g") == 0, "tipo_area").when(F.col("_g") == 1, "tipo")
             .otherwise("total"))
    return agg.select(
        nivel.alias("nivel"),
        "tipo_processo",
        "area_juridica",
        "encerrados",
        pct_of("_w", "encerrados", scale_first=True).alias("taxa_ganho"),
        pct_of("_s", "encerrados", scale_first=True).alias("taxa_acordo"),
        pct_of("_l", "encerrados", scale_first=True).alias("taxa_perda"),
    )


def outcome_trend_by_year(cases: DataFrame) -> DataFrame:
    """Win, settlement and loss rates of closed cases per filing year."""
    agg = (
        closed_cases(cases).filter(F.col("data_distribuicao").isNotNull())
        .groupBy(F.year("data_distribuicao").alias("ano"))
        .agg(
            F.count(F.lit(1)).alias("encerrados"),
            count_if(F.col("resultado_final") == S.OUTCOME_WON).alias("_w"),
            count_if(F.col("resultado_final") == S.OUTCOME_SETTLED).alias("_s"),
            count_if(F.col("resultado_final") == S.OUTCOME_LOST).alias("_l"),
        )
    )
    return agg.select(
        "ano", "encerrados",
        pct_of("_w", "encerrados").alias("taxa_ganho"),
        pct_of("_s", "encerrados").alias("taxa_acordo"),
        pct_of("_l", "encerrados").alias("taxa_perda"),
    )


def cost_to_claim_ratio(cases: DataFrame, by: str = "resultado_final") -> DataFrame:
    """Cost relative to the amount in dispute per outcome of closed cases.

    ``razao_agregada`` divides the exact sums; ``razao_media`` is the mean of
    the per-case ratios, summed order-independently.
    """
    return (
        closed_cases(cases).filter(F.col("valor_causa") > 0)
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            (money_sum("custo_total_processo") / money_sum("valor_causa")).alias("razao_agregada"),
            exact_mean(F.col("custo_total_processo") / F.col("valor_causa")).alias("razao_media"),
        )
    )


def cost_outliers(cases: DataFrame, by: str = "area_juridica",
                  value: str = "custo_total_processo", sigmas: float = 3.0) -> DataFrame:
    """Closed cases whose cost exceeds their group's mean by more than ``sigmas`` standard deviations.

    Group statistics (mean, population deviation) come from one aggregate of
    exact money sums, so they do not depend on partitioning, and are joined
    back null-safely; the statistics side has one row per group,
    so adaptive execution broadcasts it when it is small.
    """
    closed = closed_cases(cases).select("chave", by, value)
    stats = closed.groupBy(F.col(by).alias("_g")).agg(money_mean(value).alias("media"),
                                                      money_stddev_pop(value).alias("desvio"))
    joined = closed.join(stats, closed[by].eqNullSafe(stats["_g"])).select(
        "chave", by, value, "media", "desvio")
    return joined.filter(F.col(value) > F.col("media") + F.lit(sigmas) * F.col("desvio"))


def top_per_group(df: DataFrame, by: str, order: list[Column], k: int,
                  rank_col: str = "posicao") -> DataFrame:
    """First ``k`` rows of each ``by`` group under ``order``, numbered 1..k.

    A ``row_number() <= k`` filter is planned with a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per group
    and a group holding a third of the rows never lands whole in one task.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_claims_per_area(cases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest claims per practice area, ties by case key ascending."""
    ranked = top_per_group(
        cases.select("area_juridica", "chave", "valor_causa"), "area_juridica",
        [F.col("valor_causa").desc(), F.col("chave").asc()], k)
    return ranked.select("area_juridica", F.col("posicao").cast("int").alias("posicao"),
                         "chave", "valor_causa")


def distinct_cases_per_firm(bronze: DataFrame, by: str = "escritorio_externo") -> DataFrame:
    """Exact number of distinct case keys per firm text over every extract row.

    The distinct count is planned as an aggregate on (firm, key) first, so a
    firm holding a fifth of all rows is spread by the pair's hash.
    """
    return bronze.groupBy(by).agg(F.countDistinct(case_key("id_processo")).cast("bigint").alias("casos"))


def approx_distinct_cases_per_firm(bronze: DataFrame, by: str = "escritorio_externo",
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct case keys per firm from a HyperLogLog++ sketch of fixed size per firm.

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    return bronze.groupBy(by).agg(
        F.approx_count_distinct(case_key("id_processo"), rsd).cast("bigint").alias("casos"))


def court_district_counts(cases: DataFrame) -> DataFrame:
    """Cases and closed cases per (court, judicial district)."""
    return cases.groupBy("tribunal", "comarca").agg(
        F.count(F.lit(1)).alias("casos"), count_if(_closed()).alias("encerrados"))


FIRM_SCORECARD_SQL = PORTFOLIO_CTE + f"""
SELECT escritorio_externo,
       count(*)::BIGINT AS casos,
       count(*) FILTER (WHERE status = 'Finalizado')::BIGINT AS encerrados,
       CASE WHEN count(*) FILTER (WHERE status = 'Finalizado') > 0 THEN
         {rnd("100.0 * count(*) FILTER (WHERE status = 'Finalizado' AND resultado_final = 'Ganho') / count(*) FILTER (WHERE status = 'Finalizado')")}
       END AS taxa_ganho,
       CASE WHEN count(*) FILTER (WHERE status = 'Finalizado') > 0 THEN
         {rnd("sum(duracao_dias) FILTER (WHERE status = 'Finalizado')::DOUBLE / count(*) FILTER (WHERE status = 'Finalizado')")}
       END AS tempo_medio_dias,
       {rnd(msum("custo_total_processo"))} AS custo_total
FROM portfolio GROUP BY escritorio_externo
"""

OWNER_OPEN_CASELOAD_SQL = PORTFOLIO_CTE + f"""
SELECT responsavel_interno, count(*)::BIGINT AS abertos,
       {rnd(msum("valor_causa"))} AS valor_em_jogo,
       count(*) FILTER (WHERE risco_inicial IN ('Alto', 'Muito Alto'))::BIGINT AS alto_risco
FROM portfolio WHERE status = 'Ativo' GROUP BY responsavel_interno
"""

FILINGS_BY_MONTH_SQL = PORTFOLIO_CTE + """
SELECT date_trunc('month', data_distribuicao)::DATE AS mes, tipo_processo, count(*)::BIGINT AS casos
FROM portfolio WHERE data_distribuicao IS NOT NULL GROUP BY ALL
"""

OPEN_BACKLOG_BY_MONTH_SQL = PORTFOLIO_CTE + """
, months AS (
  SELECT last_day(m::DATE) AS fim_mes FROM (
    SELECT unnest(generate_series(
      (SELECT date_trunc('month', min(data_distribuicao)) FROM portfolio),
      DATE '2024-06-01', INTERVAL 1 MONTH)) AS m)
)
SELECT fim_mes,
       (SELECT count(*) FROM portfolio p
        WHERE p.data_distribuicao IS NOT NULL AND p.data_distribuicao <= fim_mes
          AND NOT coalesce(p.status = 'Finalizado' AND p.data_fim_processo IS NOT NULL
                            AND p.data_fim_processo <= fim_mes, false))::BIGINT AS abertos
FROM months
"""

DURATION_QUANTILES_SQL = PORTFOLIO_CTE + """
, c AS (
  SELECT tipo_processo, instancia, duracao_dias FROM portfolio
  WHERE status = 'Finalizado' AND duracao_dias IS NOT NULL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY tipo_processo, instancia ORDER BY duracao_dias
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY tipo_processo, instancia) AS n
  FROM c
)
SELECT tipo_processo, instancia, max(n)::BIGINT AS n,
       min(duracao_dias) FILTER (WHERE cum * 2 >= n)::INTEGER AS p50,
       min(duracao_dias) FILTER (WHERE cum * 10 >= 9 * n)::INTEGER AS p90
FROM r GROUP BY tipo_processo, instancia
"""

SURVIVAL_SQL = PORTFOLIO_CTE + """
, base AS (
  SELECT tipo_processo, duracao_dias AS t, (status = 'Finalizado')::INTEGER AS ev
  FROM portfolio WHERE duracao_dias IS NOT NULL AND duracao_dias >= 0
), per_t AS (
  SELECT tipo_processo, t, count(*) AS rows_t, sum(ev) AS eventos FROM base GROUP BY ALL
), risk AS (
  SELECT *, sum(rows_t) OVER (PARTITION BY tipo_processo ORDER BY t DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS em_risco
  FROM per_t
)
SELECT tipo_processo, t::INTEGER AS t, em_risco::BIGINT AS em_risco, eventos::BIGINT AS eventos,
       product(1 - eventos::DOUBLE / em_risco) OVER (PARTITION BY tipo_processo ORDER BY t
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sobrevivencia
FROM risk WHERE eventos > 0
"""

OUTCOME_RATES_ROLLUP_SQL = PORTFOLIO_CTE + f"""
SELECT CASE grouping(tipo_processo, area_juridica) WHEN 0 THEN 'tipo_area' WHEN 1 THEN 'tipo'
            ELSE 'total' END AS nivel,
       tipo_processo, area_juridica, count(*)::BIGINT AS encerrados,
       {rnd("100.0 * count(*) FILTER (WHERE resultado_final = 'Ganho') / count(*)")} AS taxa_ganho,
       {rnd("100.0 * count(*) FILTER (WHERE resultado_final = 'Acordo') / count(*)")} AS taxa_acordo,
       {rnd("100.0 * count(*) FILTER (WHERE resultado_final = 'Perdido') / count(*)")} AS taxa_perda
FROM portfolio WHERE status = 'Finalizado'
GROUP BY ROLLUP (tipo_processo, area_juridica)
"""

OUTCOME_TREND_BY_YEAR_SQL = PORTFOLIO_CTE + f"""
SELECT year(data_distribuicao)::INTEGER AS ano, count(*)::BIGINT AS encerrados,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Ganho')::DOUBLE / count(*) * 100")} AS taxa_ganho,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Acordo')::DOUBLE / count(*) * 100")} AS taxa_acordo,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Perdido')::DOUBLE / count(*) * 100")} AS taxa_perda
FROM portfolio WHERE status = 'Finalizado' AND data_distribuicao IS NOT NULL
GROUP BY ALL
"""

COST_TO_CLAIM_RATIO_SQL = PORTFOLIO_CTE + f"""
SELECT resultado_final, count(*)::BIGINT AS n,
       {msum("custo_total_processo")} / {msum("valor_causa")} AS razao_agregada,
       sum((custo_total_processo / valor_causa)::VARCHAR::DECIMAL(38,18))::DOUBLE / count(*) AS razao_media
FROM portfolio WHERE status = 'Finalizado' AND valor_causa > 0
GROUP BY resultado_final
"""

COST_OUTLIERS_SQL = PORTFOLIO_CTE + """
, c AS (SELECT chave, area_juridica, custo_total_processo FROM portfolio WHERE status = 'Finalizado'),
m AS (SELECT area_juridica,
             sum(custo_total_processo::VARCHAR::DECIMAL(38,2))::DOUBLE / count(*) AS media,
             sum(custo_total_processo::VARCHAR::DECIMAL(38,2) * custo_total_processo::VARCHAR::DECIMAL(38,2))::DOUBLE
               / count(*) AS media_q
      FROM c GROUP BY area_juridica),
s AS (SELECT area_juridica, media, sqrt(greatest(media_q - media * media, 0.0)) AS desvio FROM m)
SELECT c.chave, c.area_juridica, c.custo_total_processo, s.media, s.desvio
FROM c JOIN s ON c.area_juridica IS NOT DISTINCT FROM s.area_juridica
WHERE c.custo_total_processo > s.media + 3 * s.desvio
"""

TOP_CLAIMS_PER_AREA_SQL = PORTFOLIO_CTE + """
SELECT area_juridica, posicao::INTEGER AS posicao, chave, valor_causa FROM (
  SELECT area_juridica, chave, valor_causa,
         row_number() OVER (PARTITION BY area_juridica ORDER BY valor_causa DESC, chave ASC) AS posicao
  FROM portfolio
) WHERE posicao <= 3
"""

COURT_DISTRICT_COUNTS_SQL = PORTFOLIO_CTE + """
SELECT tribunal, comarca, count(*)::BIGINT AS casos,
       count(*) FILTER (WHERE status = 'Finalizado')::BIGINT AS encerrados
FROM portfolio GROUP BY tribunal, comarca
"""

CURRENT_SNAPSHOT_SQL = """
SELECT chave, id_processo, tipo_processo, area_juridica, data_distribuicao, data_sentenca,
       data_transito_julgado, status, valor_causa, resultado_final, custos_legais,
       honorarios_advogado, responsavel_interno, escritorio_externo, tribunal, comarca,
       instancia, risco_inicial, extraido_em, carregado_em, origem
FROM (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, *,
         row_number() OVER (PARTITION BY regexp_replace(id_processo, '[^0-9]', '', 'g')
                            ORDER BY extraido_em DESC, carregado_em DESC) AS rn
  FROM processos
) WHERE rn = 1
"""

DISTINCT_CASES_PER_FIRM_SQL = """
SELECT escritorio_externo, count(DISTINCT regexp_replace(id_processo, '[^0-9]', '', 'g'))::BIGINT AS casos
FROM processos GROUP BY escritorio_externo
"""


def retired_area_cases(cases: DataFrame, areas: DataFrame) -> DataFrame:
    """Open cases filed under a practice area no longer in force, per area and owner.

    Such cases need reclassification before area reports can include them.
    The retired (area, type) pairs are a handful of taxonomy rows.
    """
    retired = areas.filter(~F.col("vigente")).select("area_juridica", "tipo_processo")
    hit = open_cases(cases).join(retired, ["area_juridica", "tipo_processo"], "left_semi")
    return hit.groupBy("area_juridica", "tipo_processo", "responsavel_interno").agg(
        F.count(F.lit(1)).alias("casos"),
        half_up(money_sum("valor_causa")).alias("valor_em_jogo"),
    )


RETIRED_AREA_CASES_SQL = PORTFOLIO_CTE + f"""
SELECT p.area_juridica, p.tipo_processo, p.responsavel_interno, count(*)::BIGINT AS casos,
       {rnd(msum("p.valor_causa"))} AS valor_em_jogo
FROM portfolio p JOIN areas a
  ON p.area_juridica = a.area_juridica AND p.tipo_processo = a.tipo_processo AND NOT a.vigente
WHERE p.status = 'Ativo'
GROUP BY ALL
"""
