"""Physical plans: pushdown, pruning, no Python in the hot path, no needless shuffles."""

from __future__ import annotations

from pleito.operators import kpis
from pleito.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_closed_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(kpis.outcome_rates(reports.silver(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Finalizado)]" in plan
    assert "ReadSchema: struct<area_juridica:string,status:string,resultado_final:string>" in plan
    assert "Python" not in plan


def test_silver_is_a_narrow_projection(spark, small_dir):
    plan = _plan(reports.silver(spark, small_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(kpis.cost_profile(reports.silver(spark, small_dir)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_portfolio_reports_shuffle_once_per_key(spark, small_dir):
    plan = _plan(reports.firm_scorecard(spark, small_dir))
    # One shuffle to pick each case's latest extract, one for the firm groups.
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_k_is_bounded(spark, small_dir):
    plan = _plan(reports.slowest_districts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
