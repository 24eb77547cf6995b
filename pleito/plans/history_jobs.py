"""Jobs keeping case history and a current-state silver table from landed extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import utc_date
from pleito.operators import history
from pleito.operators.snapshot import latest_by_key
from pleito.functions.columns import case_key
from pleito.sources import storage
from pleito.sources.tables import read_extracts
from pleito.streaming import sinks

AsOf = dt.date | str


def case_status_history(spark: SparkSession, source_dir: str, table_root: str | None = None,
                        incremental_days: int = 3) -> DataFrame:
    """Slowly changing history of each case's status and outcome, kept by merges.

    History up to the last ``incremental_days`` landing days is built in one
    pass; each later day's extracts are then merged in: the cases they touch
    are recomputed, which closes their previous current version.  Every merge
    publishes a new version of the history layer.
    """
    table_root = table_root or storage.new_folder(spark, "status-history")
    extracts = read_extracts(spark, source_dir)
    day = utc_date("carregado_em")
    days = sorted(r[0] for r in extracts.select(day.alias("d")).distinct().collect())
    split = max(len(days) - incremental_days, 0)
    landed = extracts.filter(day <= F.lit(days[split - 1])) if split else extracts.limit(0)
    storage.write_layer(history.status_versions(landed).select(*history.HISTORY_COLUMNS),
                        table_root)
    for d in days[split:]:
        current = storage.read_layer(spark, table_root)
        new_rows = extracts.filter(day == F.lit(d))
        merged = history.merge_status_history(current, extracts.filter(day <= F.lit(d)),
                                              new_rows)
        storage.write_layer(merged, table_root)
    return storage.read_layer(spark, table_root)


def apply_batch(spark: SparkSession, table_root: str, batch: DataFrame, batch_id: int,
                compact_every: int = 30) -> None:
    """Merge one landed batch of extracts into the current-state table at ``table_root``.

    The batch is stored as its own committed folder tagged with ``batch_id``;
    the current state resolves the newest snapshot per case across batches,
    so older snapshots never overwrite newer ones, reapplying a batch changes
    nothing and a batch interrupted midway is simply not committed.  Every
    ``compact_every`` batches the state is compacted to one row per case.
    """
    sinks.write_batch(batch.select(*S.BRONZE_COLUMNS), table_root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        rows = sinks.read_batches(spark, table_root, S.BRONZE_SCHEMA).drop(sinks.BATCH_COLUMN)
        latest = latest_by_key(rows, case_key("id_processo"), ["extraido_em", "carregado_em"])
        sinks.write_base(latest.select(*S.BRONZE_COLUMNS), table_root, batch_id)


def current_table(spark: SparkSession, table_root: str,
                  as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Current-state silver table: one row per case key, plus ``extraido_em``."""
    rows = sinks.read_batches(spark, table_root, S.BRONZE_SCHEMA).drop(sinks.BATCH_COLUMN)
    cols = ["chave"] + S.SILVER_COLUMNS + ["extraido_em"]
    return history.current_state(rows, as_of).select(*cols)


def backfill(spark: SparkSession, rows: DataFrame, table_root: str, upto_batch: int) -> None:
    """Merge many landed batches at once into a compacted base covering ``upto_batch``.

    Because the newest extraction wins whatever the order of application,
    merging a run of daily batches in one job gives the same table as
    applying them one day at a time, at the cost of one shuffle.
    """
    latest = latest_by_key(rows.select(*S.BRONZE_COLUMNS), case_key("id_processo"),
                           ["extraido_em", "carregado_em"])
    sinks.write_base(latest.select(*S.BRONZE_COLUMNS), table_root, upto_batch)


def replay_by_day(spark: SparkSession, extracts: DataFrame, table_root: str,
                  incremental_days: int = 3, compact_every: int = 30) -> None:
    """Apply landed extracts to the table by UTC landing day, in day order.

    History up to the last ``incremental_days`` days is loaded as one backfill
    base; the remaining days are then merged one batch per day, as the daily
    job does.  Batch ids are day positions, so a stopped replay resumes after
    the last committed day and reapplying a day is harmless.  The day list
    has one row per calendar day.
    """
    days = sorted(r[0] for r in extracts.select(utc_date("carregado_em").alias("d"))
                  .distinct().collect())
    done = sinks.last_batch(spark, table_root)
    split = max(len(days) - incremental_days, 0)
    if split > 0 and done < split - 1:
        bulk = extracts.filter(utc_date("carregado_em") <= F.lit(days[split - 1]))
        backfill(spark, bulk, table_root, split - 1)
        done = split - 1
    for batch_id in range(max(done + 1, split), len(days)):
        batch = extracts.filter(utc_date("carregado_em") == F.lit(days[batch_id]))
        apply_batch(spark, table_root, batch, batch_id, compact_every)


def silver_upsert(spark: SparkSession, source_dir: str, table_root: str | None = None,
                  as_of: AsOf = S.DEFAULT_AS_OF) -> DataFrame:
    """Merge each day's landed extracts into a current-state silver table keyed by case."""
    table_root = table_root or storage.new_folder(spark, "silver-upsert")
    replay_by_day(spark, read_extracts(spark, source_dir), table_root)
    return current_table(spark, table_root, as_of)
