"""Medallion jobs: bronze, silver and gold as published catalog tables.

A :class:`Store` names where layers live (a root folder shared by the
cluster), the catalog database and the file format.  Each layer job reads
the previous layer by name, falling back to its storage root, and publishes
a new version of its own layer; a failed write keeps the previous version
readable, and rerunning replaces rather than appends.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.operators import kpis
from pleito.operators.clean import to_silver
from pleito.sources import storage
from pleito.sources.tables import conform


@dataclass(frozen=True)
class Store:
    """Where the medallion layers live."""

    root: str
    database: str = "pleito"
    fmt: str = "parquet"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


GOLD_TABLES = (
    S.GOLD_OUTCOME_RATES,
    S.GOLD_RESOLUTION_TIME,
    S.GOLD_COST_BY_OUTCOME,
    S.GOLD_WORKLOAD,
)


def ingest(raw: DataFrame) -> DataFrame:
    """Bronze rows from raw extracts: the 20 declared columns, values untouched.

    Extra columns are dropped and a missing one raises; nothing is trimmed,
    parsed, cast beyond the declared types, or filled.
    """
    return conform(raw, S.BRONZE_SCHEMA)


def build_bronze(spark: SparkSession, raw: DataFrame, store: Store) -> str:
    """Publish raw extracts as the bronze table; returns its qualified name."""
    name = store.name(S.BRONZE_TABLE)
    storage.publish(spark, ingest(raw), name, store.path(S.BRONZE_TABLE), store.fmt)
    return name


def build_silver(spark: SparkSession, store: Store,
                 as_of: dt.date | str = S.DEFAULT_AS_OF) -> str:
    """Read bronze (by name, else path), clean it into silver and publish it."""
    bronze = storage.load_layer(spark, store.name(S.BRONZE_TABLE), store.path(S.BRONZE_TABLE),
                                store.fmt)
    name = store.name(S.SILVER_TABLE)
    storage.publish(spark, to_silver(bronze, as_of), name, store.path(S.SILVER_TABLE), store.fmt)
    return name


def gold_frames(silver: DataFrame) -> dict[str, DataFrame]:
    """The four gold KPI tables computed from silver, by table name."""
    return {
        S.GOLD_OUTCOME_RATES: kpis.outcome_rates(silver),
        S.GOLD_RESOLUTION_TIME: kpis.resolution_time(silver),
        S.GOLD_COST_BY_OUTCOME: kpis.cost_profile(silver),
        S.GOLD_WORKLOAD: kpis.workload(silver),
    }


def build_gold(spark: SparkSession, store: Store, parallel: int = 4) -> list[str]:
    """Read silver (by name, else path) and publish the four gold tables.

    The four small aggregate jobs are submitted concurrently (Spark schedules
    jobs from several threads side by side); the catalog is then updated
    one table at a time, each pointing at its committed version.
    """
    silver = storage.load_layer(spark, store.name(S.SILVER_TABLE), store.path(S.SILVER_TABLE),
                                store.fmt)
    frames = gold_frames(silver)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {t: pool.submit(storage.write_layer, df, store.path(t), store.fmt)
                   for t, df in frames.items()}
        paths = {t: f.result() for t, f in futures.items()}
    names = []
    for table in frames:
        storage.point_table(spark, store.name(table), paths[table], store.fmt)
        names.append(store.name(table))
    return names


def row_counts(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """Row count of each published table, read back by name.

    ``rows`` holds (layer, table, qualified name).  Counts are computed by one
    union of per-table aggregates, not a driver loop over results.
    """
    parts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.lit(layer).alias("camada"), F.lit(table).alias("tabela"), "linhas")
        for layer, table, qualified in rows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def medallion(spark: SparkSession, raw: DataFrame, store: Store,
              as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Run bronze, silver and gold in order; report each published table's rows."""
    bronze = build_bronze(spark, raw, store)
    silver = build_silver(spark, store, as_of)
    gold = build_gold(spark, store)
    rows = [("bronze", S.BRONZE_TABLE, bronze), ("silver", S.SILVER_TABLE, silver)]
    rows += [("gold", t, n) for t, n in zip(GOLD_TABLES, gold)]
    return row_counts(spark, rows)


def insights(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """The published gold tables and the data behind every portfolio chart.

    Gold tables are read by name; the analyses read silver by name, else by
    path.  Nothing is collected: each entry is a lazy DataFrame.
    """
    from pleito.operators import insights as an

    silver = storage.load_layer(spark, store.name(S.SILVER_TABLE), store.path(S.SILVER_TABLE),
                                store.fmt)
    points = an.claim_cost_points(silver)
    out = {t: storage.load_layer(spark, store.name(t), store.path(t), store.fmt)
           for t in GOLD_TABLES}
    out.update({
        "risk_distribution": an.distribution(silver),
        "firm_spend": an.total_spend(silver),
        "slowest_districts": an.slowest(silver),
        "risk_outcome_counts": an.contingency(silver),
        "risk_outcome_matrix": an.contingency_matrix(silver),
        "claim_cost_points": points,
        "claim_cost_density": an.log_density(points),
    })
    return out


#: Results of the closing report and their key columns.
REPORT_KEYS = {
    "kpi_outcome_rates": ["area_juridica"],
    "kpi_resolution_time": ["tipo_processo", "instancia"],
    "kpi_cost_by_outcome": ["resultado_final"],
    "kpi_workload": ["responsavel_interno", "escritorio_externo"],
    "risk_distribution": ["risco_inicial"],
    "firm_spend": ["escritorio_externo"],
    "slowest_districts": ["comarca"],
    "risk_outcome_matrix": ["risco_inicial"],
    "claim_cost_density": ["resultado_final", "x_bin", "y_bin"],
}
REPORT_TABLE = "relatorio_analises"


def as_measures(df: DataFrame, analysis: str, keys: list[str]) -> DataFrame:
    """One row per row and non-key column of ``df``: (analise, grupo, medida, valor)."""
    measures = [F.struct(F.lit(c).alias("medida"), F.col(c).cast("double").alias("valor")) for c in df.columns if c not in keys]
    return df.select(F.lit(analysis).alias("analise"), F.array(*[F.col(k).cast("string") for k in keys]).alias("grupo"),
                     F.explode(F.array(*measures)).alias("m")).select("analise", "grupo", "m.*")


def build_report(spark: SparkSession, store: Store) -> str:
    """Publish all KPIs and analyses as one long table, read from silver and gold by name."""
    found = insights(spark, store)
    gold = dict(zip(REPORT_KEYS, GOLD_TABLES))
    parts = [as_measures(found[gold.get(name, name)], name, keys) for name, keys in REPORT_KEYS.items()]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    name = store.name(REPORT_TABLE)
    storage.publish(spark, report, name, store.path(REPORT_TABLE), store.fmt)
    return name


def ingest_csv(spark: SparkSession, csv_path: str, store: Store,
               rejects_table: str = "bronze_rejeitados") -> tuple[DataFrame, DataFrame]:
    """Load CSV extracts (header, UTF-8) into bronze with the declared schema.

    Records that do not fit the schema are not dropped: they go to a rejects
    table with their raw text.  Both tables replace their previous contents.
    Returns (bronze, rejects) as read back from the published tables.
    """
    corrupt = "_registro"
    raw = storage.read_csv(spark, csv_path, S.BRONZE_SCHEMA, corrupt_column=corrupt)
    # Spark refuses plans that look only at the corrupt-record column of a raw
    # CSV scan, so both outputs come from one stored copy of the parsed rows.
    parsed = spark.read.parquet(storage.write_layer(raw, storage.new_folder(spark, "csv-staged")))
    good = parsed.filter(F.col(corrupt).isNull()).drop(corrupt)
    bad = parsed.filter(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("registro"))
    bronze_name = store.name(S.BRONZE_TABLE)
    rejects_name = store.name(rejects_table)
    storage.publish(spark, good, bronze_name, store.path(S.BRONZE_TABLE), store.fmt)
    storage.publish(spark, bad, rejects_name, store.path(rejects_table), store.fmt)
    return spark.table(bronze_name), spark.table(rejects_name)


QUARANTINE_TABLE = "bronze_quarentena"
REASONS_TABLE = "bronze_quarentena_motivos"


def validate(spark: SparkSession, raw: DataFrame, areas: DataFrame, store: Store,
             as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Check raw rows, quarantine the failing ones and build silver from the rest.

    The checked rows are stored once, so the quarantine table, silver and the
    per-reason counts all read the same result instead of re-running the
    checks.  The counts of rows breaking each rule are published and returned.
    """
    from pleito.operators import quality

    checked_path = storage.write_layer(quality.rule_checks(ingest(raw), areas),
                                       store.path("_bronze_checado"))
    checked = spark.read.parquet(checked_path)
    storage.publish(spark, quality.quarantine(checked), store.name(QUARANTINE_TABLE),
                    store.path(QUARANTINE_TABLE), store.fmt)
    storage.publish(spark, to_silver(quality.clean_rows(checked), as_of),
                    store.name(S.SILVER_TABLE), store.path(S.SILVER_TABLE), store.fmt)
    counts = store.name(REASONS_TABLE)
    storage.publish(spark, quality.reason_counts(checked), counts, store.path(REASONS_TABLE), store.fmt)
    return spark.table(counts)
