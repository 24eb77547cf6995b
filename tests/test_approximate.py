"""Error bounds of the approximate reports against their exact versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pleito.operators import insights
from pleito.plans import reports


def test_approx_quantiles_within_one_percent_of_rank(spark, medium_dir):
    approx = {(r.tipo_processo, r.instancia): r for r in
              reports.approx_duration_quantiles(spark, medium_dir).collect()}
    cases = reports.current_portfolio(spark, medium_dir)
    closed = cases.filter((F.col("status") == "Finalizado") & F.col("duracao_dias").isNotNull())
    groups = closed.groupBy("tipo_processo", "instancia").agg(
        F.sort_array(F.collect_list("duracao_dias")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        values, a = g.v, approx[(g.tipo_processo, g.instancia)]
        n = len(values)
        assert a.n == n
        for q, got in ((0.5, a.p50), (0.9, a.p90)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, medium_dir):
    exact = {r.escritorio_externo: r.casos for r in
             reports.distinct_cases_per_firm(spark, medium_dir).collect()}
    approx = {r.escritorio_externo: r.casos for r in
              reports.approx_distinct_cases_per_firm(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for firm, n in exact.items():
        assert abs(approx[firm] - n) <= 0.05 * n


def test_chi_square_matches_closed_form(spark, medium_dir):
    matrix = reports.risk_outcome_matrix(spark, medium_dir).collect()
    got = insights.chi_square(spark.createDataFrame(matrix)).collect()[0]
    rows = [[r.Acordo, r.Ganho, r.Perdido] for r in matrix if r.Acordo + r.Ganho + r.Perdido > 0]
    cols = [sum(r[j] for r in rows) for j in range(3)]
    keep = [j for j in range(3) if cols[j] > 0]
    n = sum(cols)
    chi = sum((r[j] - sum(r) * cols[j] / n) ** 2 / (sum(r) * cols[j] / n) for r in rows for j in keep)
    dof = (len(rows) - 1) * (len(keep) - 1)
    assert got.n == n and got.graus_liberdade == dof
    assert math.isclose(got.qui_quadrado, chi, rel_tol=1e-9)
    # For an even number of degrees of freedom the tail has a closed form.
    assert dof % 2 == 0
    half = chi / 2
    tail = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(dof // 2))
    assert math.isclose(got.p_valor, tail, rel_tol=1e-9, abs_tol=1e-15)
    assert math.isclose(got.v_cramer, math.sqrt(chi / (n * (min(len(rows), len(keep)) - 1))),
                        rel_tol=1e-9)
