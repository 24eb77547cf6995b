"""Forecast of monthly legal spend per expense type, with a back-test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito.functions.columns import money
from pleito.operators.ledger import counted

HORIZON = 6
#: Months of history that a forecast may rest on, each tried without and with their trend.
SPANS = (3, 6, 12, 24)
#: Earlier half-years on which the span and trend are chosen.
TRIALS = 4


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_spend(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Net spend per expense type and month number, from the earliest posting's month to that of ``as_of``, 0 included."""
    postings = ledger.filter(counted(ledger) & (F.col("data_lancamento") <= F.lit(as_of)))
    sums = postings.groupBy("tipo_despesa", _month("data_lancamento").alias("m")).agg(F.sum(money("valor")).alias("gasto"))
    first = sums.agg(F.min("m").alias("m"))
    months = F.explode(F.sequence(first.scalar(), F.lit(as_of.year * 12 + as_of.month - 1)))
    return sums.select("tipo_despesa").distinct().select("tipo_despesa", months.alias("m")).join(
        sums, ["tipo_despesa", "m"], "left").select("tipo_despesa", "m", F.coalesce("gasto", F.lit(0)).cast("double").alias("gasto"))


def _tried(series: DataFrame, starts: list[int]) -> DataFrame:
    """Every forecast for the half-years from each of ``starts``, from earlier months alone."""
    tries = series.select("tipo_despesa").distinct().select(
        "tipo_despesa", F.explode(F.array(*map(F.lit, starts))).alias("inicio")).select(
        "*", F.explode(F.array(*map(F.lit, SPANS))).alias("meses"))
    past = tries.join(series, "tipo_despesa", "left").filter((F.col("m") < F.col("inicio")) & (F.col("m") >= F.col("inicio") - F.col("meses")))
    level = past.groupBy("tipo_despesa", "inicio", "meses").agg(
        F.avg("gasto").alias("nivel"), F.coalesce(F.regr_slope("gasto", "m"), F.lit(0.0)).alias("passo"), F.avg("m").alias("meio"))
    known = tries.join(level, ["tipo_despesa", "inicio", "meses"], "left").na.fill(0.0, ["nivel", "passo", "meio"])
    months = known.select("*", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("tendencia")).select(
        "*", F.explode(F.sequence("inicio", F.col("inicio") + HORIZON - 1)).alias("m"))
    spend = F.col("nivel") + F.col("tendencia") * F.col("passo") * (F.col("m") - F.col("meio"))
    return months.select("tipo_despesa", "inicio", "meses", "tendencia", "m", F.greatest(spend, F.lit(0.0)).alias("previsto"))


def spend_forecast(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Spend and forecast per expense type for the six months up to ``as_of`` and the six after.

    A forecast continues the mean of recent months, with or without their
    trend.  What would have missed least over all types in the four half-years
    before is used.  So the months up to ``as_of`` are forecast as they would
    have been at their start.
    """
    series = monthly_spend(ledger, as_of)
    after = as_of.year * 12 + as_of.month
    tried = _tried(series, [after - HORIZON * k for k in range(TRIALS + 2)])
    misses = tried.join(series, ["tipo_despesa", "m"]).groupBy("inicio", "meses", "tendencia").agg(
        F.sum(F.abs(F.col("gasto") - F.col("previsto"))).alias("erro"))
    starts = F.explode(F.array(F.lit(after - HORIZON), F.lit(after))).alias("de")
    earlier = misses.select("*", starts).filter((F.col("inicio") < F.col("de")) & (F.col("inicio") >= F.col("de") - HORIZON * TRIALS))
    best = earlier.groupBy("de", "meses", "tendencia").agg(F.sum("erro").alias("erro")).groupBy("de").agg(
        F.min_by(F.struct("meses", "tendencia"), F.struct("erro", "meses", "tendencia")).alias("b"))
    chosen = tried.join(best.select(F.col("de").alias("inicio"), "b.*"), ["inicio", "meses", "tendencia"])
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    return chosen.join(series, ["tipo_despesa", "m"], "left").select(
        "tipo_despesa", month.alias("mes"), (F.col("m") < after).alias("teste"), "gasto", "previsto")
