"""The spend forecast uses no later postings and beats each type's mean."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pleito.operators.forecast import monthly_spend, spend_forecast
from pleito.sources.tables import read_ledger

AS_OF = dt.date(2024, 6, 30)


def test_forecast_beats_the_mean_and_looks_at_no_later_posting(spark, medium_dir):
    ledger = read_ledger(spark, medium_dir)
    found = spend_forecast(ledger, AS_OF).toPandas()
    series = monthly_spend(ledger, AS_OF).toPandas()
    kinds = series.tipo_despesa.nunique()
    assert len(found) == 12 * kinds and found.previsto.min() >= 0 and found.previsto.notna().all()
    mean = series[series.m < 2024 * 12].groupby("tipo_despesa").gasto.mean()
    tested = found[found.teste]
    assert tested.gasto.notna().all() and found[~found.teste].gasto.isna().all()
    assert (tested.previsto - tested.gasto).abs().sum() < (tested.tipo_despesa.map(mean) - tested.gasto).abs().sum()
    # Made-up amounts in the tested months must not change their forecasts.
    later = ledger.withColumn("valor", F.when(F.col("data_lancamento") >= "2024-01-01", F.col("valor") * 50).otherwise(F.col("valor")))
    again = spend_forecast(later, AS_OF).toPandas()
    key = ["tipo_despesa", "mes"]
    assert again[again.teste].sort_values(key).previsto.round(6).tolist() == tested.sort_values(key).previsto.round(6).tolist()
