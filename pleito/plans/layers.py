"""Jobs that publish, replace, repoint and export stored layers.

Each job takes a session and the folder of source tables.  Storage goes to a
fresh folder under the session's shared scratch root unless the caller
passes one, and catalog names default to the ``pleito`` database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S
from pleito.functions.columns import utc_date
from pleito.operators import closing as closings
from pleito.operators.clean import conform_cases, to_silver
from pleito.operators.profile import profile
from pleito.plans import pipeline
from pleito.plans.pipeline import Store
from pleito.sources import storage
from pleito.sources.tables import conform, read_extracts, read_table

AsOf = dt.date | str


def _store(spark: SparkSession, root: str | None, database: str, label: str) -> Store:
    return Store(root or storage.new_folder(spark, label), database)


def bronze_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                  database: str = "pleito") -> DataFrame:
    """Land the extracts unchanged as the bronze table and read it back by name."""
    store = _store(spark, root, database, "bronze")
    name = pipeline.build_bronze(spark, read_extracts(spark, source_dir), store)
    return spark.table(name)


def silver_build(spark: SparkSession, source_dir: str, root: str | None = None,
                 database: str = "pleito", as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Publish bronze, then silver from it; read silver back by name."""
    store = _store(spark, root, database, "silver")
    pipeline.build_bronze(spark, read_extracts(spark, source_dir), store)
    return spark.table(pipeline.build_silver(spark, store, as_of))


def gold_build(spark: SparkSession, source_dir: str, root: str | None = None,
               database: str = "pleito", as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Publish bronze, silver and the four gold tables; report gold row counts."""
    store = _store(spark, root, database, "gold")
    pipeline.build_bronze(spark, read_extracts(spark, source_dir), store)
    pipeline.build_silver(spark, store, as_of)
    names = pipeline.build_gold(spark, store)
    counts = pipeline.row_counts(spark, [("gold", t, n) for t, n in zip(pipeline.GOLD_TABLES, names)])
    return counts.select("tabela", "linhas")


def medallion_end_to_end(spark: SparkSession, source_dir: str, root: str | None = None,
                         database: str = "pleito", as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Run bronze, silver and gold in one entry point; report each table's rows."""
    store = _store(spark, root, database, "medallion")
    return pipeline.medallion(spark, read_extracts(spark, source_dir), store, as_of)


def layer_overwrite(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write every extract, then replace the layer with the manual-spreadsheet rows only."""
    root = root or storage.new_folder(spark, "overwrite")
    extracts = read_extracts(spark, source_dir)
    storage.write_layer(extracts, root)
    storage.write_layer(extracts.filter(F.col("origem") == "planilha_manual"), root)
    return storage.read_layer(spark, root)


def catalog_publish(spark: SparkSession, source_dir: str, database: str = "pleito",
                    table: str = "processos_publicados", root: str | None = None) -> DataFrame:
    """Write the extracts, register them by name (idempotently) and read back through SQL."""
    root = root or storage.new_folder(spark, "publish")
    name = f"{database}.{table}"
    location = storage.publish(spark, read_extracts(spark, source_dir), name, root)
    storage.register_table(spark, name, location)
    return storage.sql_select_all(spark, name)


def catalog_repoint(spark: SparkSession, source_dir: str, database: str = "pleito",
                    table: str = "processos_por_origem", root: str | None = None) -> DataFrame:
    """Register a table at one location, then repoint it to another with more columns."""
    root = root or storage.new_folder(spark, "repoint")
    name = f"{database}.{table}"
    extracts = read_extracts(spark, source_dir)
    storage.ensure_database(spark, database)
    first = storage.write_layer(
        conform_cases(extracts.filter(F.col("origem") == "sistema_a")), f"{root}/a")
    if storage.table_exists(spark, name):
        storage.repoint_table(spark, name, first)
    else:
        storage.register_table(spark, name, first)
    second = storage.write_layer(
        extracts.filter(F.col("origem") == "sistema_b").select(*S.CASE_COLUMNS, "extraido_em"),
        f"{root}/b")
    storage.repoint_table(spark, name, second)
    return spark.table(name)


def layer_fallback_read(spark: SparkSession, source_dir: str, database: str = "pleito_ausente",
                        table: str = "processos", root: str | None = None) -> DataFrame:
    """Read a layer by name, falling back to its path when the name is not registered."""
    root = root or storage.new_folder(spark, "fallback")
    storage.write_layer(read_extracts(spark, source_dir), root)
    return storage.load_layer(spark, f"{database}.{table}", root)


def partitioned_silver_write(spark: SparkSession, source_dir: str, root: str | None = None,
                             as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Write silver partitioned by filing year; count the rows read back per partition."""
    root = root or storage.new_folder(spark, "silver-by-year")
    silver = to_silver(read_extracts(spark, source_dir), as_of)
    storage.write_layer(silver.withColumn("ano", F.year("data_distribuicao")).hint("rebalance", "ano"), root,
                        partition_by=["ano"])
    back = storage.read_layer(spark, root)
    return back.groupBy(F.col("ano").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("linhas"))


CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in S.CASE_COLUMNS])


def case_csv_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export the 17 case columns as a UTF-8 CSV folder; read it back as text."""
    root = root or storage.new_folder(spark, "csv-export")
    cases = storage.money_as_text(conform_cases(read_extracts(spark, source_dir)), S.MONEY_COLUMNS)
    path = storage.export_csv(cases, root)
    return storage.read_csv(spark, path, CSV_TEXT_SCHEMA)


EXPORT_COLUMNS = S.CASE_COLUMNS + ["extraido_em", "carregado_em"]
EXPORT_ORDER = ["carregado_em", "id_processo", "extraido_em"]


def capped_export(spark: SparkSession, source_dir: str, fmt: str = "csv",
                  max_rows: int | None = None, root: str | None = None) -> DataFrame:
    """Export at most ``max_rows`` case rows in ``fmt``; read the written rows back."""
    root = root or storage.new_folder(spark, "export")
    rows = read_extracts(spark, source_dir).select(*EXPORT_COLUMNS)
    if fmt.lower() == "csv":
        rows = storage.money_as_text(rows, S.MONEY_COLUMNS)
    path = storage.export(rows, root, fmt, max_rows, EXPORT_ORDER)
    layout = T.StructType([f for f in S.BRONZE_SCHEMA.fields if f.name in EXPORT_COLUMNS])
    if fmt.lower() == "csv":
        return storage.read_csv(spark, path, layout)
    return conform(spark.read.parquet(path), layout)


_BRONZE_SELECT = ", ".join(S.BRONZE_COLUMNS)
_CASE_SELECT = ", ".join(S.CASE_COLUMNS)

BRONZE_ROWS_SQL = f"SELECT {_BRONZE_SELECT} FROM processos"
LAYER_OVERWRITE_SQL = f"SELECT {_BRONZE_SELECT} FROM processos WHERE origem = 'planilha_manual'"
CATALOG_REPOINT_SQL = f"SELECT {_CASE_SELECT}, extraido_em FROM processos WHERE origem = 'sistema_b'"


def _layer_sql():
    from pleito.operators.sql_reference import SILVER_CTE

    part = SILVER_CTE + """
SELECT year(data_distribuicao)::INTEGER AS ano, count(*)::BIGINT AS linhas FROM silver GROUP BY 1
"""
    gold = SILVER_CTE + """
SELECT 'gold_kpi_sucesso_area' AS tabela, count(DISTINCT area_juridica)
         + max(CASE WHEN area_juridica IS NULL THEN 1 ELSE 0 END) AS linhas
FROM silver WHERE status = 'Finalizado'
UNION ALL
SELECT 'gold_kpi_tempo_resolucao', count(*) FROM (
  SELECT DISTINCT tipo_processo, instancia FROM silver WHERE status = 'Finalizado')
UNION ALL
SELECT 'gold_kpi_custo_resultado', count(*) FROM (
  SELECT DISTINCT resultado_final FROM silver WHERE status = 'Finalizado')
UNION ALL
SELECT 'gold_kpi_distribuicao_responsavel', count(*) FROM (
  SELECT DISTINCT responsavel_interno, escritorio_externo FROM silver)
"""
    medallion = f"""
SELECT 'bronze' AS camada, 'bronze_processos_juridicos' AS tabela, count(*)::BIGINT AS linhas FROM processos
UNION ALL
SELECT 'silver', 'silver_processos_juridicos', count(*)::BIGINT FROM processos
UNION ALL
SELECT 'gold', tabela, linhas::BIGINT FROM ({gold.replace('WITH silver AS', 'WITH silver AS', 1)})
"""
    return part, gold, medallion


PARTITIONED_SILVER_WRITE_SQL, GOLD_BUILD_SQL, MEDALLION_END_TO_END_SQL = _layer_sql()

def _csv_sql() -> str:
    cols = []
    for name in S.CASE_COLUMNS:
        if name in S.MONEY_COLUMNS:
            cols.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}")
        else:
            cols.append(f"NULLIF({name}, '') AS {name}")
    return f"SELECT {', '.join(cols)}, extraido_em, carregado_em FROM processos"


# The default export is CSV: empty text and NaN money read back as null.
CAPPED_EXPORT_SQL = _csv_sql()


def _csv_text_sql() -> str:
    cols = []
    for name in S.CASE_COLUMNS:
        if name in S.MONEY_COLUMNS:
            cols.append(f"CASE WHEN {name} IS NULL OR isnan({name}) THEN NULL "
                        f"ELSE {name}::VARCHAR::DECIMAL(38,2)::VARCHAR END AS {name}")
        else:
            cols.append(f"NULLIF({name}, '') AS {name}")
    return f"SELECT {', '.join(cols)} FROM processos"


# Text read back from the CSV export: money with two places, empty text as null.
CASE_CSV_EXPORT_SQL = _csv_text_sql()


CLOSED_PORTFOLIOS = "carteira_fechada"


def monthly_close(spark: SparkSession, source_dir: str, closing: dt.date | str | None = None,
                  root: str | None = None, database: str = "pleito") -> DataFrame:
    """Open cases and claims at each month end as known then, and what changed since the one before.

    Each closing's portfolio is stored as its own partition of a table.  With
    ``closing``, a month end, only that one is reported and replaced.
    """
    extracts, last = read_extracts(spark, source_dir), None
    if closing is not None:
        last = dt.date.fromisoformat(closing) if isinstance(closing, str) else closing
        if (last + dt.timedelta(days=1)).day != 1:
            raise ValueError(f"{last} is not the last day of a month")
        extracts = extracts.filter(utc_date("carregado_em") <= F.lit(last))
    report, portfolios = closings.monthly_close(extracts, last), closings.closed_portfolios(extracts, last)
    if last:
        report, portfolios = (t.filter(F.col(closings.CLOSING) == F.lit(last)) for t in (report, portfolios))
    root = root or storage.new_folder(spark, CLOSED_PORTFOLIOS)
    storage.replace_partitions(spark, portfolios.hint("rebalance", closings.CLOSING), f"{database}.{CLOSED_PORTFOLIOS}",
                               f"{root.rstrip('/')}/{CLOSED_PORTFOLIOS}", closings.CLOSING)
    return report


def insights_report(spark: SparkSession, source_dir: str, root: str | None = None,
                    database: str = "pleito_analises") -> DataFrame:
    """All KPIs and analyses in one long table, after running every layer."""
    store = _store(spark, root, database, "analises")
    pipeline.medallion(spark, read_extracts(spark, source_dir), store)
    return spark.table(pipeline.build_report(spark, store))


def _report_sql() -> str:
    """Every result's own SQL, turned into one row per key and measure."""
    from pleito.operators import insights, kpis

    results = {
        "kpi_outcome_rates": (kpis.OUTCOME_RATES_SQL, ["taxa_sucesso_ganho_pct", "taxa_acordo_pct", "total_processos_finalizados"]),
        "kpi_resolution_time": (kpis.RESOLUTION_TIME_SQL, ["tempo_medio_dias", "total_processos_finalizados"]),
        "kpi_cost_by_outcome": (kpis.COST_PROFILE_SQL, [
            "custo_medio_total", "custo_medio_custas", "custo_medio_honorarios", "valor_causa_medio", "total_processos_finalizados"]),
        "kpi_workload": (kpis.WORKLOAD_SQL, ["total_processos"]),
        "risk_distribution": (insights.RISK_DISTRIBUTION_SQL, ["count"]),
        "firm_spend": (insights.FIRM_SPEND_SQL, ["custo_total_gastos"]),
        "slowest_districts": (insights.SLOWEST_DISTRICTS_SQL, ["tempo_medio_dias", "total_processos"]),
        "risk_outcome_matrix": (insights.RISK_OUTCOME_MATRIX_SQL, ["Acordo", "Ganho", "Perdido"]),
        "claim_cost_density": (insights.CLAIM_COST_DENSITY_SQL, ["count"]),
    }
    rows = []
    for name, (sql, measures) in results.items():
        keys = pipeline.REPORT_KEYS[name]
        columns = ", ".join(f'"{c}"' for c in [*keys, *measures])
        group = ", ".join(f"{k}::VARCHAR" for k in keys)
        rows += [f"""SELECT '{name}', [{group}], '{m}', "{m}"::DOUBLE FROM ({sql}) AS t({columns})""" for m in measures]
    return "\nUNION ALL\n".join(rows)


INSIGHTS_REPORT_SQL = _report_sql()


SOURCE_TABLES = ("processos", "andamentos", "despesas", "escritorios", "areas")


def table_profile(spark: SparkSession, source_dir: str, root: str | None = None, database: str = "pleito") -> DataFrame:
    """Profile of every column of all source tables; each run's profile is stored beside the earlier ones."""
    parts = [profile(read_table(spark, source_dir, t), t) for t in SOURCE_TABLES]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    run = dt.datetime.now(dt.timezone.utc).strftime("e%Y%m%dT%H%M%S%f")
    root = root or storage.new_folder(spark, "perfis")
    storage.replace_partitions(spark, found.withColumn("execucao", F.lit(run)), f"{database}.perfil_tabelas",
                               f"{root.rstrip('/')}/perfil_tabelas", "execucao")
    return spark.table(f"{database}.perfil_tabelas").filter(F.col("execucao") == run).drop("execucao")
