"""Heavy hitters over the movement stream with a bounded, mergeable summary.

The summary is a Misra-Gries table of at most ``k`` (case, count) pairs plus
two numbers: ``N``, the distinct movements seen, and ``D``, the total amount
subtracted when the table overflowed.  For every case the true count ``f``
satisfies ``c <= f <= c + D`` (``c`` is 0 for cases not in the table) and
``D <= N / (k + 1)`` (Agarwal et al., "Mergeable summaries", 2012).
Reporting ``c + D`` therefore never underestimates and overestimates by at
most ``N / (k + 1)``.

Each micro-batch is counted exactly per case (a distributed aggregate), added
to the previous table, and pruned: when more than ``k`` cases remain, the
(k+1)-th largest count is subtracted from all and non-positive entries are
dropped.  Only top-(k+1) selections and the ``k``-row table are ever
gathered, so memory is bounded whatever the stream size.  The table is
stored per batch id next to the stream checkpoint, so a restart resumes from
the last committed table and a replayed batch recomputes the same one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S
from pleito.streaming import sinks
from pleito.streaming.jobs import StreamPaths, distinct_movements, file_stream

SUMMARY_SCHEMA = T.StructType([
    T.StructField("id_processo", T.StringType()),
    T.StructField("c", T.LongType()),
    T.StructField("_n", T.LongType()),
    T.StructField("_d", T.LongType()),
])


def counters_for(eps: float) -> int:
    """Table size ``k`` giving an overestimate of at most ``eps * N``."""
    return max(1, math.ceil(1.0 / eps) - 1)


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    paths = [p for p in sinks.committed_batches(spark, root)
             if sinks.batch_id_of(p) < batch_id]
    if not paths:
        return None
    return spark.read.schema(SUMMARY_SCHEMA).parquet(paths[-1])


def merge_batch(spark: SparkSession, prev: DataFrame | None, batch_cases: DataFrame,
                k: int) -> DataFrame:
    """New summary rows after adding one batch's movements (one row per movement).

    The returned frame holds the pruned table plus a metadata row with a null
    case key carrying ``N`` and ``D``.
    """
    counts = batch_cases.groupBy("id_processo").agg(F.count(F.lit(1)).alias("c"))
    n_batch = counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    if prev is None:
        n_prev, d_prev = 0, 0
        table = counts
    else:
        meta = prev.filter(F.col("id_processo").isNull()).select("_n", "_d").first()
        n_prev, d_prev = (meta["_n"], meta["_d"]) if meta else (0, 0)
        old = prev.filter(F.col("id_processo").isNotNull()).select("id_processo", "c")
        table = (old.unionByName(counts).groupBy("id_processo")
                 .agg(F.sum("c").cast("bigint").alias("c")))
    # The (k+1)-th largest count, if the table overflows; a bounded top-k.
    top = table.orderBy(F.col("c").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("size"), F.min("c").alias("v")).first()
    cut = top["v"] if top["size"] > k else 0
    pruned = table.select("id_processo", (F.col("c") - F.lit(cut)).alias("c")).filter("c > 0")
    n_total, d_total = n_prev + n_batch, d_prev + cut
    meta_row = spark.createDataFrame([(None, 0, n_total, d_total)], SUMMARY_SCHEMA)
    return pruned.select("id_processo", "c", F.lit(n_total).alias("_n"),
                         F.lit(d_total).alias("_d")).unionByName(meta_row)


def report(summary: DataFrame, phi: float) -> DataFrame:
    """Cases whose upper bound ``c + D`` exceeds ``phi * N``.

    Every table row carries ``N`` and ``D``, so no join is needed.
    """
    cases = summary.filter(F.col("id_processo").isNotNull())
    est = (F.col("c") + F.col("_d")).cast("bigint")
    return cases.filter(est > F.lit(phi) * F.col("_n")).select(
        "id_processo", est.alias("n_estimado"))


def run_heavy_hitters(spark: SparkSession, source: str, paths: StreamPaths, phi: float = 0.001,
                      eps: float = 0.0001) -> DataFrame:
    """Cases with more than ``phi`` of all distinct movements, in one streaming pass.

    Every such case is reported; ``n_estimado`` never undercounts and
    overcounts by at most ``eps * N``.
    """
    k = counters_for(eps)
    stream = distinct_movements(file_stream(spark, source, S.MOVEMENT_SCHEMA))

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = _previous(spark, paths.table, batch_id)
        summary = merge_batch(spark, prev, batch.select("id_processo"), k)
        sinks.write_batch(summary, paths.table, batch_id)

    sinks.run_to_end(stream.select("id_processo").writeStream.outputMode("append")
                     .foreachBatch(sink), paths.checkpoint)
    done = sinks.committed_batches(spark, paths.table)
    if not done:
        return spark.createDataFrame([], "id_processo string, n_estimado bigint")
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(done[-1])
    return report(summary, phi)


def approx_busiest_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter cases of the movement feed (phi = 0.001), in one streaming pass."""
    from pleito.sources.tables import table_path

    return run_heavy_hitters(spark, table_path(source_dir, "andamentos"),
                             StreamPaths.fresh(spark, "heavy-hitters"))
