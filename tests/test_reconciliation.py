"""Counts reconcile across layers and reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from pleito.operators import insights, kpis
from pleito.plans import reports
from pleito.sources.tables import read_extracts


def test_counts_add_up(spark, medium_dir):
    bronze = read_extracts(spark, medium_dir)
    silver = reports.silver(spark, medium_dir).cache()
    total = bronze.count()
    closed = silver.filter(F.col("status") == "Finalizado").count()
    assert silver.count() == total

    def summed(df, col):
        return df.agg(F.sum(col)).first()[0]

    assert summed(kpis.outcome_rates(silver), "total_processos_finalizados") == closed
    assert summed(kpis.resolution_time(silver), "total_processos_finalizados") == closed
    assert summed(kpis.cost_profile(silver), "total_processos_finalizados") == closed
    assert summed(insights.contingency(silver), "count") == closed
    assert summed(kpis.workload(silver), "total_processos") == total
    assert summed(insights.distribution(silver), "count") == total
    assert insights.claim_cost_points(silver).count() == closed


def test_rates_stay_in_range(spark, medium_dir):
    rates = kpis.outcome_rates(reports.silver(spark, medium_dir))
    bad = rates.filter((F.col("taxa_sucesso_ganho_pct") < 0) | (F.col("taxa_acordo_pct") < 0)
                       | (F.col("taxa_sucesso_ganho_pct") + F.col("taxa_acordo_pct") > 100.01))
    assert bad.count() == 0


def test_ledger_totals_add_up(spark, medium_dir):
    from pleito.operators import ledger
    from pleito.sources.tables import read_ledger

    rows = read_ledger(spark, medium_dir)
    totals = ledger.case_totals(rows)
    counted = rows.filter(ledger.counted(rows))
    want = counted.agg(F.sum(F.col("valor").cast("decimal(28,2)"))).first()[0]
    got = totals.agg(F.sum(F.col("total").cast("decimal(28,2)"))).first()[0]
    assert got == want
    assert totals.agg(F.sum("n_lancamentos")).first()[0] == counted.count()
