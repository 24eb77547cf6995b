"""Report jobs over a source folder of case tables.

Each job takes a session and the folder holding the source tables
(``processos.parquet``, ``andamentos.parquet``, ...) and returns a lazy
DataFrame.  Jobs only compose operators; reading is declared, so Catalyst
prunes columns and pushes the closed-case filter into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pleito import schema as S
from pleito.functions.columns import case_key
from pleito.operators import (
    case_mix,
    clean,
    comparables,
    deadlines,
    dossier,
    forecast,
    insights,
    kpis,
    ledger,
    snapshot,
    spelling,
)
from pleito.operators import docket_flow as flow
from pleito.operators import movements as mv
from pleito.operators import portfolio as pf
from pleito.operators.clean import to_silver
from pleito.operators.snapshot import portfolio
from pleito.sources import storage
from pleito.sources.tables import (
    read_areas,
    read_extracts,
    read_firms,
    read_ledger,
    read_movements,
)

AsOf = dt.date | str


def silver(spark: SparkSession, source_dir: str, as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Silver over every extract row (repeats kept)."""
    return to_silver(read_extracts(spark, source_dir), as_of)


def current_portfolio(spark: SparkSession, source_dir: str,
                      as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Silver of each case's latest extract, keyed by ``chave``."""
    return portfolio(read_extracts(spark, source_dir), as_of)


# Gold KPIs ---------------------------------------------------------------
#
# Each KPI job publishes its gold table (a new version of the layer, the
# catalog name pointing at it) and serves the stored rows sorted.

def _publish_gold(spark: SparkSession, df: DataFrame, table: str, root: str | None,
                  database: str) -> DataFrame:
    root = root or storage.new_folder(spark, table)
    name = f"{database}.{table}"
    storage.publish(spark, df, name, root)
    return spark.table(name)


def kpi_outcome_rates(spark: SparkSession, source_dir: str, root: str | None = None,
                      database: str = "pleito") -> DataFrame:
    """Share of closed cases won and settled per practice area (gold_kpi_sucesso_area)."""
    gold = _publish_gold(spark, kpis.outcome_rates(silver(spark, source_dir)),
                         S.GOLD_OUTCOME_RATES, root, database)
    return kpis.served(gold, "taxa_sucesso_ganho_pct", ["area_juridica"])


def kpi_resolution_time(spark: SparkSession, source_dir: str, root: str | None = None,
                        database: str = "pleito") -> DataFrame:
    """Mean days to resolution of closed cases per type and level (gold_kpi_tempo_resolucao)."""
    gold = _publish_gold(spark, kpis.resolution_time(silver(spark, source_dir)),
                         S.GOLD_RESOLUTION_TIME, root, database)
    return kpis.served(gold, "tempo_medio_dias", ["tipo_processo", "instancia"])


def kpi_cost_by_outcome(spark: SparkSession, source_dir: str, root: str | None = None,
                        database: str = "pleito") -> DataFrame:
    """Mean costs and claim of closed cases per outcome (gold_kpi_custo_resultado)."""
    gold = _publish_gold(spark, kpis.cost_profile(silver(spark, source_dir)),
                         S.GOLD_COST_BY_OUTCOME, root, database)
    return kpis.served(gold, "custo_medio_total", ["resultado_final"])


def kpi_workload(spark: SparkSession, source_dir: str, root: str | None = None,
                 database: str = "pleito") -> DataFrame:
    """Cases per in-house owner and outside firm, all rows (gold_kpi_distribuicao_responsavel)."""
    gold = _publish_gold(spark, kpis.workload(silver(spark, source_dir)), S.GOLD_WORKLOAD,
                         root, database)
    return kpis.served(gold, "total_processos", ["responsavel_interno", "escritorio_externo"])


# Analyses over every silver row -----------------------------------------

def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per initial risk rating over every row."""
    return kpis.served(insights.distribution(silver(spark, source_dir)), "count", ["risco_inicial"])


def firm_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total legal cost per outside firm over every row, open cases included."""
    return kpis.served(insights.total_spend(silver(spark, source_dir)), "custo_total_gastos",
                       ["escritorio_externo"])


def slowest_districts(spark: SparkSession, source_dir: str, k: int = 5,
                      min_cases: int = 5) -> DataFrame:
    """The slowest districts by mean resolution time among those with enough closed cases."""
    return insights.slowest(silver(spark, source_dir), "comarca", k, min_cases)


def risk_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed cases per (initial risk, final outcome), long form."""
    return insights.contingency(silver(spark, source_dir))


def risk_outcome_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk-by-outcome contingency matrix of closed cases."""
    return insights.contingency_matrix(silver(spark, source_dir))


def risk_outcome_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square independence test and Cramer's V of risk against outcome."""
    return insights.chi_square(insights.contingency_matrix(silver(spark, source_dir)))


def claim_cost_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim value against total cost of every closed row."""
    return insights.claim_cost_points(silver(spark, source_dir))


def claim_cost_density(spark: SparkSession, source_dir: str,
                       bins_per_decade: int = 4) -> DataFrame:
    """Closed cases per outcome in log-log cells of claim and total cost."""
    points = insights.claim_cost_points(silver(spark, source_dir))
    return insights.log_density(points, bins_per_decade=bins_per_decade)


def closed_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closed rows of silver with every silver column."""
    return clean.closed_cases(silver(spark, source_dir))


def silver_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw case rows conformed to the typed layout (dates parsed, money as is)."""
    return clean.typed(read_extracts(spark, source_dir))


def case_end_and_duration(spark: SparkSession, source_dir: str,
                          as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Each row's end date and duration in days."""
    df = clean.typed(read_extracts(spark, source_dir))
    df = clean.with_duration(clean.with_end_date(df, as_of))
    return df.select("id_processo", "status", "data_fim_processo", "duracao_dias")


def case_total_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled money columns and each row's total cost."""
    df = clean.with_total_cost(clean.fill_amounts(read_extracts(spark, source_dir)))
    return df.select("id_processo", *S.MONEY_COLUMNS, "custo_total_processo")


def bronze_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows with exact repeats removed."""
    return snapshot.distinct_rows(read_extracts(spark, source_dir))


# Analyses of the current portfolio ---------------------------------------

def current_case_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each case's latest extract, keyed by the digits of its number."""
    return snapshot.current_snapshot(read_extracts(spark, source_dir))


def firm_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Caseload, closed cases, win rate, mean days and total cost per firm."""
    return pf.firm_scorecard(current_portfolio(spark, source_dir))


def owner_open_caseload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open cases, claim value at stake and high-risk cases per in-house lawyer."""
    return pf.owner_open_caseload(current_portfolio(spark, source_dir))


def filings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cases per filing month and case type."""
    return pf.filings_by_month(current_portfolio(spark, source_dir))


def open_backlog_by_month(spark: SparkSession, source_dir: str,
                          as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Open cases at each month end up to the as-of month."""
    return pf.open_backlog_by_month(current_portfolio(spark, source_dir, as_of), as_of)


def resolution_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier curve of time to resolution per case type."""
    return pf.survival_curve(current_portfolio(spark, source_dir))


def duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of resolution time per type and level."""
    return pf.duration_quantiles(current_portfolio(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution time, bounded memory."""
    return pf.approx_duration_quantiles(current_portfolio(spark, source_dir))


def outcome_rates_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates by type and area, by type and overall."""
    return pf.outcome_rates_rollup(current_portfolio(spark, source_dir))


def outcome_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates of closed cases per filing year."""
    return pf.outcome_trend_by_year(current_portfolio(spark, source_dir))


def cost_to_claim_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost relative to claim value per outcome."""
    return pf.cost_to_claim_ratio(current_portfolio(spark, source_dir))


def cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed cases costing more than three deviations above their area's mean."""
    return pf.cost_outliers(current_portfolio(spark, source_dir))


def top_claims_per_area(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The largest claims in each practice area."""
    return pf.top_claims_per_area(current_portfolio(spark, source_dir), k)


def court_district_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and closed cases per court and district."""
    return pf.court_district_counts(current_portfolio(spark, source_dir))


def distinct_cases_per_firm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct cases per firm text across all extracts."""
    return pf.distinct_cases_per_firm(read_extracts(spark, source_dir))


def approx_distinct_cases_per_firm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cases per firm text, fixed memory per firm."""
    return pf.approx_distinct_cases_per_firm(read_extracts(spark, source_dir))


# Cost ledger --------------------------------------------------------------

def case_ledger_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net legal spend per case from the ledger: court costs, fees, other."""
    return ledger.case_totals(read_ledger(spark, source_dir))


def ledger_case_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costs and fees on each case's latest extract against the ledger."""
    snap = snapshot.current_snapshot(read_extracts(spark, source_dir))
    totals = ledger.case_totals(read_ledger(spark, source_dir), case_key("id_processo"), "chave")
    return ledger.reconcile(snap, totals)


def firm_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net spend billed by each firm, with its registered name."""
    return ledger.firm_monthly_spend(read_ledger(spark, source_dir), read_firms(spark, source_dir))


def reversal_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger reversals with a missing original, another case, or a wrong amount."""
    return ledger.reversal_anomalies(read_ledger(spark, source_dir))


def payables_aging(spark: SparkSession, source_dir: str,
                   as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Pending ledger amounts per firm by age band."""
    return ledger.payables_aging(read_ledger(spark, source_dir), as_of)


# Docket movements (batch) -------------------------------------------------

def busiest_cases(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The cases with the most distinct docket movements."""
    return mv.busiest_cases(read_movements(spark, source_dir), k)


def case_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each case's ordered list of movement kinds with first and last dates."""
    return mv.case_timeline(read_movements(spark, source_dir))


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from filing to judgment and judgment to final judgment per case."""
    return mv.stage_durations(read_movements(spark, source_dir))


def firm_contract_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger postings billed by a firm before its contract began or after it ended."""
    return ledger.contract_breaches(read_ledger(spark, source_dir), read_firms(spark, source_dir))


def retired_area_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open cases under practice areas no longer in force, per area and owner."""
    return pf.retired_area_cases(current_portfolio(spark, source_dir),
                                 read_areas(spark, source_dir))


def movement_extract_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases whose docket status disagrees with their latest extract's status."""
    moves = mv.distinct_movements(read_movements(spark, source_dir),
                                  ["id_processo", "ocorrido_em", "status_apos", "resultado"])
    snap = snapshot.current_snapshot(read_extracts(spark, source_dir))
    return mv.status_mismatches(mv.current_status(moves), snap)


def open_case_aging(spark: SparkSession, source_dir: str,
                    as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Open cases per owner by days since their last docket movement."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return mv.open_case_aging(current_portfolio(spark, source_dir, as_of),
                              read_movements(spark, source_dir), as_of)


def settlement_value_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled amount over claim value of settled cases, per practice area."""
    return mv.settlement_ratios(current_portfolio(spark, source_dir),
                                read_movements(spark, source_dir))


def comparable_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the twenty closed cases most like each open case ended."""
    return comparables.comparable_cases(current_portfolio(spark, source_dir))


def docket_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each kind of movement follows another, and after how many days."""
    return flow.docket_flow(read_movements(spark, source_dir))


def firm_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each outside firm's wins against those expected from its mix of cases."""
    return case_mix.firm_case_mix(current_portfolio(spark, source_dir), read_firms(spark, source_dir))


def standard_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current portfolio with one spelling per label and name."""
    return spelling.standard_cases(snapshot.current_snapshot(read_extracts(spark, source_dir)),
                                   read_areas(spark, source_dir), read_firms(spark, source_dir))


def spend_forecast(spark: SparkSession, source_dir: str, as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Spend per expense type: forecast for the next six months and tested on the last six."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return forecast.spend_forecast(read_ledger(spark, source_dir), day)


def case_dossier(spark: SparkSession, source_dir: str, root: str | None = None, database: str = "pleito") -> DataFrame:
    """One row per case from all sources, published as a gold table."""
    found = dossier.case_dossier(current_portfolio(spark, source_dir), read_movements(spark, source_dir),
                                 read_ledger(spark, source_dir), read_firms(spark, source_dir))
    return _publish_gold(spark, found, "gold_dossie_processos", root, database)


def deadline_control(spark: SparkSession, source_dir: str, as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Reply deadlines that publications start, and whether a filing met them."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return deadlines.deadline_control(read_movements(spark, source_dir), day)
