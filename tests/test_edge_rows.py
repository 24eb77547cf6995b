"""Golden edge rows for the cleaning rules and every aggregate.

The twelve rows below are made up for this test; each exercises one rule
(fallback end dates, duplicates, null and misspelt status, NaN and
unparseable money, impossible dates, negative durations).  Expected values
follow the documented semantics with as_of = 2024-06-30.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.operators import insights, kpis
from pleito.operators.clean import to_silver
from tests.rows import assert_same_rows

D = dt.date
HEADER = S.CASE_COLUMNS
# Made-up case rows; money is text here and cast as an extract loader would.
EDGE = [
    ("E01", "T1", "AR1", "2020-01-01", "2020-03-01", "2020-04-10", "Finalizado", "120000", "Ganho", "1000", "5000", "R1", "F1", "C1", "D1", "I1", "Baixo"),
    ("E02", "T1", "AR1", "2021-01-01", "2021-02-20", None, "Finalizado", "50000", "Acordo", "500", "2000", "R1", "F1", "C1", "D1", "I1", "Baixo"),
    ("E03", "T1", "AR1", "2021-01-01", None, None, "Finalizado", "20000", "Perdido", None, "1500", "R1", "F2", "C1", "D1", "I1", "Alto"),
    ("E04", "T2", "AR2", "2024-01-01", None, None, "Ativo", "30000", "Em Andamento", "600", "1200", "R2", "F2", "C1", "D2", "I1", "Médio"),
    ("E04", "T2", "AR2", "2024-01-01", None, None, "Ativo", "30000", "Em Andamento", "600", "1200", "R2", "F2", "C1", "D2", "I1", "Médio"),
    ("E05", "T2", "AR2", "2024-06-01", "2024-06-10", None, "Ativo", "40000", "Em Andamento", "700", "1300", "R2", "F2", "C1", "D2", "I1", "Médio"),
    ("E06", "T3", "AR3", "2022-01-11", "2022-01-01", None, "Finalizado", "NaN", "Ganho", "abc", "3000", "R2", "F1", "C1", "D1", "I1", "Alto"),
    ("E07", "T3", "AR3", "2022-02-30", "2022-05-01", "2022-06-01", "Finalizado", "80000", "Perdido", "800.25", "4000.50", "R1", "F1", "C1", "D1", "I2", "Alto"),
    ("E08", "T1", "AR1", "2023-01-01", "2023-01-31", None, None, "15000", "Ganho", "500", "1000", "R1", "F2", "C1", "D2", "I1", "Baixo"),
    ("E09", "T1", "AR1", "2023-01-01", "2023-01-21", None, "finalizado", "15000", "Ganho", "500", "1000", "R1", None, "C1", "D2", "I1", "Baixo"),
    ("E10", "T2", None, "2020-01-01", "2021-01-01", "2022-01-01", "Finalizado", "60000", None, "900", "2100", "R2", "F1", "C1", "D2", "I2", None),
    ("E11", "T2", "AR2", "2024-07-05", None, None, "Ativo", "25000", "Em Andamento", "500", "1000", "R2", "F2", "C1", "D2", "I1", "Muito Alto"),
]


@pytest.fixture(scope="module", params=["null", "empty"])
def silver(spark, request):
    rows = EDGE
    if request.param == "empty":
        # Missing dates delivered as '' instead of null must behave the same.
        rows = [tuple("" if (v is None and HEADER[i] in S.DATE_COLUMNS) else v
                      for i, v in enumerate(r)) for r in EDGE]
    schema = ", ".join(f"{c} string" for c in HEADER)
    bronze = spark.createDataFrame(rows, schema)
    return to_silver(bronze, D(2024, 6, 30)).cache()


def test_silver_rows(silver):
    got = silver.select("id_processo", "data_fim_processo", "duracao_dias",
                        "custo_total_processo").collect()
    want = [
        ("E01", D(2020, 4, 10), 100, 6000.0), ("E02", D(2021, 2, 20), 50, 2500.0),
        ("E03", None, None, 1500.0), ("E04", D(2024, 6, 30), 181, 1800.0),
        ("E04", D(2024, 6, 30), 181, 1800.0), ("E05", D(2024, 6, 30), 29, 2000.0),
        ("E06", D(2022, 1, 1), -10, 3000.0), ("E07", D(2022, 6, 1), None, 4800.75),
        ("E08", D(2023, 1, 31), 30, 1500.0), ("E09", D(2023, 1, 21), 20, 1500.0),
        ("E10", D(2022, 1, 1), 731, 3000.0), ("E11", D(2024, 6, 30), -5, 1500.0),
    ]
    assert_same_rows(got, want)


def test_outcome_rates(silver):
    assert_same_rows(kpis.outcome_rates(silver).collect(),
                     [("AR3", 50.0, 0.0, 2), ("AR1", 33.33, 33.33, 3), (None, 0.0, 0.0, 1)])


def test_resolution_time_is_a_row_mean(silver):
    assert_same_rows(kpis.resolution_time(silver).collect(),
                     [("T2", "I2", 731.0, 1), ("T1", "I1", 50.0, 3), ("T3", "I1", -10.0, 1),
                      ("T3", "I2", None, 1)])


def test_cost_profile(silver):
    assert_same_rows(kpis.cost_profile(silver).collect(), [
        ("Ganho", 4500.0, 500.0, 4000.0, 60000.0, 2),
        ("Perdido", 3150.38, 400.13, 2750.25, 50000.0, 2),
        (None, 3000.0, 900.0, 2100.0, 60000.0, 1),
        ("Acordo", 2500.0, 500.0, 2000.0, 50000.0, 1),
    ])


def test_workload(silver):
    assert_same_rows(kpis.workload(silver).collect(), [
        ("R2", "F2", 4), ("R1", "F1", 3), ("R1", "F2", 2), ("R2", "F1", 2), ("R1", None, 1)])


def test_distribution_and_spend(silver):
    assert_same_rows(insights.distribution(silver).collect(), [
        ("Baixo", 4), ("Alto", 3), ("Médio", 3), ("Muito Alto", 1), (None, 1)])
    assert_same_rows(insights.total_spend(silver).collect(), [
        ("F1", 19300.75), ("F2", 10100.0), (None, 1500.0)])


def test_slowest_applies_minimum_before_ranking(silver):
    assert_same_rows(insights.slowest(silver).collect(), [("D1", 28.0, 5)])


def test_contingency_long_and_wide(silver):
    assert_same_rows(insights.contingency(silver).collect(), [
        ("Alto", "Ganho", 1), ("Alto", "Perdido", 2), ("Baixo", "Acordo", 1),
        ("Baixo", "Ganho", 1), (None, None, 1)])
    assert_same_rows(insights.contingency_matrix(silver).collect(), [
        ("Alto", 0, 1, 2), ("Baixo", 1, 1, 0)])


def test_log_density_and_points(silver):
    points = insights.claim_cost_points(silver)
    assert sorted(r.id_processo for r in points.collect()) == [
        "E01", "E02", "E03", "E06", "E07", "E10"]
    assert_same_rows(insights.log_density(points).collect(), [
        ("Acordo", 18, 13, 1), ("Ganho", 20, 15, 1), ("Perdido", 17, 12, 1),
        ("Perdido", 19, 14, 1)])


def test_rate_divides_before_multiplying(spark):
    rows = [("A", "Finalizado", "Ganho" if i < 23 else "Perdido") for i in range(160)]
    df = spark.createDataFrame(rows, "area_juridica string, status string, resultado_final string")
    r = kpis.outcome_rates(df).collect()[0]
    assert r.taxa_sucesso_ganho_pct == 14.37


def test_top_k_tie_at_the_boundary(spark):
    # Districts made up for the test: B and C tie on the mean at the cut.
    rows = []
    for d, days in [("A", 300), ("B", 200), ("C", 200), ("D", 100)]:
        rows += [(d, "Finalizado", days)] * 5
    df = spark.createDataFrame(rows, "comarca string, status string, duracao_dias int")
    got = [r.comarca for r in insights.slowest(df, k=2).collect()]
    assert got == ["A", "B"]


def test_empty_input(spark):
    schema = ", ".join(f"{c} string" for c in HEADER)
    silver = to_silver(spark.createDataFrame([], schema))
    assert kpis.outcome_rates(silver).count() == 0
    assert insights.contingency_matrix(silver).count() == 0
    chi = insights.chi_square(insights.contingency_matrix(silver)).collect()
    assert chi[0].graus_liberdade == 0 and chi[0].qui_quadrado is None


def test_chi_square_against_hand_computation(spark):
    # A 2x3 table made up for the test: chi2 and its p-value computed by hand.
    m = spark.createDataFrame([("x", 10, 20, 30), ("y", 20, 20, 10)],
                              "risco_inicial string, Acordo long, Ganho long, Perdido long")
    r = insights.chi_square(m).collect()[0]
    rows, cols = [[10, 20, 30], [20, 20, 10]], [30, 40, 40]
    n = 110
    chi = sum((rows[i][j] - sum(rows[i]) * cols[j] / n) ** 2 / (sum(rows[i]) * cols[j] / n)
              for i in range(2) for j in range(3))
    assert r.n == 110 and r.graus_liberdade == 2
    assert r.qui_quadrado == pytest.approx(chi)
    # With two degrees of freedom the survival function is exp(-x / 2).
    import math
    assert r.p_valor == pytest.approx(math.exp(-chi / 2))
    assert r.v_cramer == pytest.approx(math.sqrt(chi / (n * 1)))
    assert F is not None


def test_matrix_can_discover_its_columns(silver):
    wide = insights.contingency_matrix(silver, discover=True)
    assert sorted(wide.columns) == sorted(["risco_inicial", "Acordo", "Ganho", "Perdido"])
    assert_same_rows(wide.select("risco_inicial", "Acordo", "Ganho", "Perdido").collect(),
                     [("Alto", 0, 1, 2), ("Baixo", 1, 1, 0)])
