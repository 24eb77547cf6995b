"""Structured Streaming jobs over landed extracts, movements and ledger postings.

Every job reads its input as a file stream with a declared schema, keeps its
progress and state in a checkpoint under a shared folder, and writes through
an exactly-once sink (the file sink's commit log, or per-batch folders for
upserts).  ``run_*`` functions process everything available and stop; run
them again after new files land and they resume from the checkpoint.

Redelivered movements repeat the id, and movements may arrive in any order and
months late.  Every id seen is therefore kept in the stream's state, without an
event-time limit, so no first delivery is ever taken for a repeat or for late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S
from pleito.functions.columns import case_key, money
from pleito.operators import ledger
from pleito.operators import movements as mv
from pleito.sources import storage
from pleito.sources.tables import table_path
from pleito.streaming import sinks


@dataclass(frozen=True)
class StreamPaths:
    """Output table folder and checkpoint folder of one streaming job."""

    table: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, label: str) -> StreamPaths:
        root = storage.new_folder(spark, label)
        return StreamPaths(f"{root}/tabela", f"{root}/checkpoint")


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or one file) as a stream.

    Files in nested delivery folders are picked up too.  A single file is
    watched through its folder with a file-name filter, as the stream source
    lists folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(source)


def distinct_movements(stream: DataFrame) -> DataFrame:
    """Drop redelivered movements (same id) from a movement stream, whenever they arrive."""
    return stream.dropDuplicates(["id_andamento"])


# Append-only ingestion ------------------------------------------------------------

def run_bronze_ingest(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Append landed extract files to bronze exactly once per file; read bronze back.

    Every input row is kept once per occurrence (exact repeats in the input
    stay repeated); the file sink's commit log makes restarts neither lose nor
    duplicate rows.
    """
    stream = file_stream(spark, source, S.BRONZE_SCHEMA)
    sinks.run_to_end(stream.writeStream.format("parquet").outputMode("append")
                     .option("path", paths.table), paths.checkpoint)
    return spark.read.schema(S.BRONZE_SCHEMA).parquet(paths.table)


def run_movement_ingest(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Append each distinct movement to the movements table exactly once."""
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))
    sinks.run_to_end(stream.writeStream.format("parquet").outputMode("append")
                     .option("path", paths.table), paths.checkpoint)
    return spark.read.schema(S.MOVEMENT_SCHEMA).parquet(paths.table)


def run_late_movements(spark: SparkSession, source: str, paths: StreamPaths,
                       lateness_days: int = mv.LATENESS_DAYS) -> DataFrame:
    """Write movements received more than ``lateness_days`` late to a side table."""
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))
    late = mv.late_movements(stream, lateness_days)
    sinks.run_to_end(late.writeStream.format("parquet").outputMode("append")
                     .option("path", paths.table), paths.checkpoint)
    schema = T.StructType([
        T.StructField("id_andamento", T.LongType()),
        T.StructField("id_processo", T.StringType()),
        T.StructField("ocorrido_em", T.TimestampType()),
        T.StructField("registrado_em", T.TimestampType()),
        T.StructField("atraso_dias", T.LongType()),
    ])
    return spark.read.schema(schema).parquet(paths.table)


# Keyed state with upserts --------------------------------------------------------------

def _run_upsert(spark: SparkSession, updates: DataFrame, paths: StreamPaths, keys: list[str],
                compact_every: int = 50, publish_root: str | None = None) -> None:
    """Run a stateful aggregation in update mode into an upsert table.

    Every ``compact_every`` batches the current view is stored as a compacted
    base, so reading the table never walks its whole history.  With
    ``publish_root``, each batch also publishes the current view as a new
    version of that layer (for small tables that readers poll).
    """
    schema = updates.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, paths.table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            sinks.write_base(sinks.current_view(spark, paths.table, schema, keys),
                             paths.table, batch_id)
        if publish_root:
            storage.write_layer(sinks.current_view(spark, paths.table, schema, keys),
                                publish_root)

    sinks.run_to_end(updates.writeStream.outputMode("update").foreachBatch(sink),
                     paths.checkpoint)


def run_current_status(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Maintain each case's current status and outcome from the movement stream.

    Keyed state per case holds the latest status and outcome by event time,
    so late and out-of-order movements never override newer ones.  Changed
    cases are upserted into the current-status table after every batch.
    """
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))
    keyed = stream.select("id_andamento", "id_processo", "ocorrido_em", "status_apos", "resultado")
    status_ord = F.when(F.col("status_apos").isNotNull(),
                        F.struct(F.col("ocorrido_em").alias("o"), F.col("id_andamento").alias("i")))
    result_ord = F.when(F.col("resultado").isNotNull(),
                        F.struct(F.col("ocorrido_em").alias("o"), F.col("id_andamento").alias("i")))
    updates = keyed.groupBy("id_processo").agg(
        F.max_by(F.struct("status_apos", "ocorrido_em"), status_ord).alias("_s"),
        F.max_by(F.col("resultado"), result_ord).alias("resultado_atual"),
        F.count(F.lit(1)).alias("n_andamentos"),
    ).select(
        "id_processo",
        F.col("_s.status_apos").alias("status_atual"),
        F.col("_s.ocorrido_em").alias("status_desde"),
        "resultado_atual",
        "n_andamentos",
    )
    _run_upsert(spark, updates, paths, ["id_processo"])
    return sinks.current_view(spark, paths.table, updates.schema, ["id_processo"])


def run_daily_counts(spark: SparkSession, source: str, paths: StreamPaths,
                     lateness_days: int = mv.LATENESS_DAYS) -> DataFrame:
    """Movements per UTC day and kind, accepting those at most ``lateness_days`` late.

    Counting groups by a one-day event-time window; movements later than the
    bound are left to the late-movements side table.  The state holds one
    counter per (day, kind), so it is bounded by the calendar.
    """
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))
    on_time = stream.filter(~mv.is_late(lateness_days))
    updates = on_time.groupBy(F.window("ocorrido_em", "1 day").alias("_w"), "tipo_andamento").agg(
        F.count(F.lit(1)).alias("n_andamentos"))
    updates = updates.select(mv.utc_date(F.col("_w.start")).alias("dia"), "tipo_andamento",
                             "n_andamentos")
    _run_upsert(spark, updates, paths, ["dia", "tipo_andamento"])
    return sinks.current_view(spark, paths.table, updates.schema, ["dia", "tipo_andamento"])


def run_movement_sessions(spark: SparkSession, source: str, paths: StreamPaths,
                          gap_days: int = 30) -> DataFrame:
    """Sessions of activity per case, robust to late movements merging sessions.

    The streaming state keeps one summary per (case, chunk of ``gap_days``);
    sessions are assembled from the current summaries, so a late movement
    that bridges two bursts merges them in the final result.
    """
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))
    updates = mv.session_chunks(stream.select("id_andamento", "id_processo", "ocorrido_em"),
                                gap_days)
    _run_upsert(spark, updates, paths, ["id_processo", "_chunk"])
    chunks = sinks.current_view(spark, paths.table, updates.schema, ["id_processo", "_chunk"])
    return mv.sessions_from_chunks(chunks, gap_days)


def run_firm_ledger_spend(spark: SparkSession, source: str, paths: StreamPaths,
                          publish_root: str | None = None) -> DataFrame:
    """Running net spend per firm as ledger postings stream in.

    After every batch the running totals (one row per firm) are published as
    a new version of the totals layer at ``publish_root``.
    """
    stream = file_stream(spark, source, S.LEDGER_SCHEMA)
    counted = stream.filter(ledger.counted(stream) & F.col("id_escritorio").isNotNull())
    updates = counted.groupBy("id_escritorio").agg(
        F.sum(money("valor")).alias("_total"),
        F.count(F.lit(1)).alias("n_lancamentos"),
        F.max("data_lancamento").alias("ultimo_lancamento"),
    ).select("id_escritorio", F.col("_total").cast("double").alias("total"), "n_lancamentos",
             "ultimo_lancamento")
    publish_root = publish_root or f"{paths.table}-publicado"
    _run_upsert(spark, updates, paths, ["id_escritorio"], publish_root=publish_root)
    return sinks.current_view(spark, paths.table, updates.schema, ["id_escritorio"])


CASE_STATE_SCHEMA = ("extraido long, carregado long, id_processo string, area_juridica string, "
                     "fechado int, ganho int, acordo int")
DELTA_SCHEMA = "area_juridica string, d_fechados long, d_ganhos long, d_acordos long"


def outcome_deltas_fn():
    """Per-case state function emitting changes to the per-area outcome counters.

    State holds the case's latest snapshot (extraction time, landing time,
    case number) and its contribution (area, closed, won, settled).  A newer
    snapshot retracts the old contribution and adds the new one; an older or
    equal one changes nothing, so arrival order and replays never matter.
    Built here, self-contained, so it ships to Python workers by value.
    """
    import pandas as pd

    cols = ["area_juridica", "d_fechados", "d_ganhos", "d_acordos"]

    def deltas(key, batches, state):
        best = None
        for pdf in batches:
            order = pdf.sort_values(["extraido", "carregado", "id_processo"], kind="stable")
            row = order.iloc[-1]
            cand = (int(row["extraido"]), int(row["carregado"]), str(row["id_processo"]),
                    None if pd.isna(row["area_juridica"]) else row["area_juridica"],
                    int(row["fechado"]), int(row["ganho"]), int(row["acordo"]))
            if best is None or cand[:3] > best[:3]:
                best = cand
        old = state.get if state.exists else None
        if best is None or (old is not None and tuple(old[:3]) >= best[:3]):
            yield pd.DataFrame({c: [] for c in cols})
            return
        rows = []
        if old is not None:
            rows.append((old[3], -old[4], -old[5], -old[6]))
        rows.append((best[3], best[4], best[5], best[6]))
        state.update(best)
        yield pd.DataFrame(rows, columns=cols)

    return deltas


def rates_from_counters(counters: DataFrame) -> DataFrame:
    """Outcome rates per area from summed counter deltas (areas with closed cases)."""
    from pleito.functions.columns import pct_of

    total = counters.groupBy("area_juridica").agg(
        F.sum("d_fechados").alias("total_processos_finalizados"),
        F.sum("d_ganhos").alias("_won"), F.sum("d_acordos").alias("_settled"))
    return total.filter(F.col("total_processos_finalizados") > 0).select(
        "area_juridica",
        pct_of("_won", "total_processos_finalizados").alias("taxa_sucesso_ganho_pct"),
        pct_of("_settled", "total_processos_finalizados").alias("taxa_acordo_pct"),
        F.col("total_processos_finalizados").cast("bigint").alias("total_processos_finalizados"))


def run_streaming_outcome_rates(spark: SparkSession, source: str, paths: StreamPaths,
                                rates_root: str | None = None, incremental: bool = False,
                                compact_every: int = 50) -> DataFrame:
    """Win and settlement rates per area, each case counted once at its latest extract.

    Two strategies, same result:

    * default: a JVM streaming aggregation keeps each case's latest snapshot
      (newest extraction, then landing, then case number) and upserts the
      changed cases; after every batch the rates are recomputed from the
      current cases (one scan of a table with one row per case).
    * ``incremental=True``: ``applyInPandasWithState`` keeps each case's
      latest snapshot and turns every newer snapshot into counter changes
      (old contribution retracted, new one added); per-batch work follows
      the batch, at the price of a Python call per updated case.

    Either way the rates are published as a new version of the rates layer
    after every batch.
    """
    if incremental:
        return _run_incremental_rates(spark, source, paths, rates_root, compact_every)
    from pleito.operators.kpis import outcome_rates

    stream = file_stream(spark, source, S.BRONZE_SCHEMA)
    keep = ["area_juridica", "status", "resultado_final", "extraido_em"]
    ordering = F.struct("extraido_em", "carregado_em", "id_processo")
    updates = stream.groupBy(case_key("id_processo").alias("chave")).agg(
        *[F.max_by(F.col(c), ordering).alias(c) for c in keep])
    schema = updates.schema
    rates_root = rates_root or f"{paths.table}-taxas"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, paths.table, batch_id)
        cases = sinks.current_view(spark, paths.table, schema, ["chave"])
        if compact_every and (batch_id + 1) % compact_every == 0:
            sinks.write_base(cases, paths.table, batch_id)
        storage.write_layer(outcome_rates(cases), rates_root)

    sinks.run_to_end(updates.writeStream.outputMode("update").foreachBatch(sink),
                     paths.checkpoint)
    return outcome_rates(sinks.current_view(spark, paths.table, schema, ["chave"]))


def _run_incremental_rates(spark: SparkSession, source: str, paths: StreamPaths,
                           rates_root: str | None, compact_every: int) -> DataFrame:
    """Rates from per-case state emitting counter changes (see above)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    stream = file_stream(spark, source, S.BRONZE_SCHEMA)
    closed = F.col("status") == S.STATUS_CLOSED
    keyed = stream.select(
        case_key("id_processo").alias("chave"),
        F.unix_micros("extraido_em").alias("extraido"),
        F.unix_micros("carregado_em").alias("carregado"),
        "id_processo",
        "area_juridica",
        F.coalesce(closed, F.lit(False)).cast("int").alias("fechado"),
        F.coalesce(closed & (F.col("resultado_final") == S.OUTCOME_WON), F.lit(False))
        .cast("int").alias("ganho"),
        F.coalesce(closed & (F.col("resultado_final") == S.OUTCOME_SETTLED), F.lit(False))
        .cast("int").alias("acordo"),
    )
    deltas = keyed.groupBy("chave").applyInPandasWithState(
        outcome_deltas_fn(), DELTA_SCHEMA, CASE_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    rates_root = rates_root or f"{paths.table}-taxas"
    counter_schema = T._parse_datatype_string(DELTA_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_area = batch.groupBy("area_juridica").agg(
            F.sum("d_fechados").alias("d_fechados"), F.sum("d_ganhos").alias("d_ganhos"),
            F.sum("d_acordos").alias("d_acordos"))
        sinks.write_batch(per_area, paths.table, batch_id)
        counters = sinks.read_batches(spark, paths.table, counter_schema).drop(
            sinks.BATCH_COLUMN)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compacted = counters.groupBy("area_juridica").agg(
                *[F.sum(c).alias(c) for c in ("d_fechados", "d_ganhos", "d_acordos")])
            sinks.write_base(compacted, paths.table, batch_id)
        storage.write_layer(rates_from_counters(counters), rates_root)

    sinks.run_to_end(deltas.writeStream.outputMode("append").foreachBatch(sink),
                     paths.checkpoint)
    counters = sinks.read_batches(spark, paths.table, counter_schema).drop(sinks.BATCH_COLUMN)
    return rates_from_counters(counters)


# Jobs over a folder of source tables ---------------------------------------------

def streaming_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract files into bronze exactly once."""
    return run_bronze_ingest(spark, table_path(source_dir, "processos"),
                             StreamPaths.fresh(spark, "bronze-stream"))


def movement_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the movement feed into the movements table, dropping redeliveries."""
    return run_movement_ingest(spark, table_path(source_dir, "andamentos"),
                               StreamPaths.fresh(spark, "movements-stream"))


def case_current_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each case's current status and outcome from the movement stream."""
    return run_current_status(spark, table_path(source_dir, "andamentos"),
                              StreamPaths.fresh(spark, "status-stream"))


def daily_movement_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements per day and kind from the stream, within the lateness bound."""
    return run_daily_counts(spark, table_path(source_dir, "andamentos"),
                            StreamPaths.fresh(spark, "daily-stream"))


def late_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements that reached the feed after the lateness bound."""
    return run_late_movements(spark, table_path(source_dir, "andamentos"),
                              StreamPaths.fresh(spark, "late-stream"))


def movement_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of docket activity per case from the movement stream."""
    return run_movement_sessions(spark, table_path(source_dir, "andamentos"),
                                 StreamPaths.fresh(spark, "sessions-stream"))


def firm_ledger_spend_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running net spend per firm from the ledger stream."""
    return run_firm_ledger_spend(spark, table_path(source_dir, "despesas"),
                                 StreamPaths.fresh(spark, "ledger-stream"))


def streaming_kpi_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates per area kept current as extracts stream in."""
    return run_streaming_outcome_rates(spark, table_path(source_dir, "processos"),
                                       StreamPaths.fresh(spark, "rates-stream"))


FIRM_LEDGER_SPEND_SQL = """
SELECT id_escritorio, sum(valor::VARCHAR::DECIMAL(38,2))::DOUBLE AS total,
       count(*)::BIGINT AS n_lancamentos, max(data_lancamento) AS ultimo_lancamento
FROM despesas
WHERE moeda = 'BRL' AND situacao <> 'cancelado' AND valor IS NOT NULL AND id_escritorio IS NOT NULL
GROUP BY id_escritorio
"""

MOVEMENT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM andamentos"


def _rates_sql():
    from pleito.operators.sql_reference import PORTFOLIO_CTE, rnd

    return PORTFOLIO_CTE + f"""
SELECT area_juridica,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Ganho')::DOUBLE / count(*) * 100")} AS taxa_sucesso_ganho_pct,
       {rnd("count(*) FILTER (WHERE resultado_final = 'Acordo')::DOUBLE / count(*) * 100")} AS taxa_acordo_pct,
       count(*)::BIGINT AS total_processos_finalizados
FROM portfolio WHERE status = 'Finalizado'
GROUP BY area_juridica
"""


STREAMING_OUTCOME_RATES_SQL = _rates_sql()
