"""Exactly-once sinks for streaming jobs without a transactional table format.

Stateful aggregations emit, per micro-batch, the keys whose values changed
(``update`` output mode).  :func:`write_batch` stores each micro-batch's
changes in its own committed folder named by the batch id, so replaying a
batch after a restart writes an equivalent folder and never double counts;
:func:`current_view` resolves the newest value of every key.  Together with
the stream checkpoint this gives an upsert table whose state survives stops,
restarts and lost executors.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito.sources import storage

BATCH_COLUMN = "_lote"
_BATCH_RE = re.compile(r"^b(\d{12})-(\d{16})-[0-9a-f]{8}$")
_BASE_RE = re.compile(r"^base(\d{12})-(\d{16})-[0-9a-f]{8}$")


def _stamp() -> str:
    return f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Store one micro-batch's rows under ``root``, tagged with the batch id."""
    path = f"{root.rstrip('/')}/b{batch_id:012d}-{_stamp()}"
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode(
        "errorifexists").parquet(path)
    return path


def _committed(spark: SparkSession, root: str,
               pattern: re.Pattern) -> dict[int, tuple[int, str]]:
    """Committed folders per id: (write time, path) of the newest attempt."""
    found: dict[int, tuple[int, str]] = {}
    for name in storage.committed_folders(spark, root):
        m = pattern.match(name)
        if m:
            key, written = int(m.group(1)), int(m.group(2))
            if key not in found or written > found[key][0]:
                found[key] = (written, f"{root.rstrip('/')}/{name}")
    return found


def committed_batches(spark: SparkSession, root: str, written_after: int = -1) -> list[str]:
    """One committed folder per batch id (the newest attempt), in batch order.

    With ``written_after``, only folders written after that time are listed.
    """
    latest = _committed(spark, root, _BATCH_RE)
    return [latest[b][1] for b in sorted(latest) if latest[b][0] > written_after]


def batch_id_of(path: str) -> int:
    """Batch id encoded in a batch folder's name."""
    m = _BATCH_RE.match(path.rstrip("/").rsplit("/", 1)[-1])
    if not m:
        raise ValueError(f"not a batch folder: {path}")
    return int(m.group(1))


def write_base(df: DataFrame, root: str, upto_batch: int) -> str:
    """Store a compacted copy of the table covering every batch up to ``upto_batch``.

    Readers then skip the batch folders it covers, so reading cost stays
    proportional to the table, not to its history.
    """
    path = f"{root.rstrip('/')}/base{upto_batch:012d}-{_stamp()}"
    df.withColumn(BATCH_COLUMN, F.lit(upto_batch).cast("bigint")).write.mode(
        "errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest compacted base plus every batch committed after it.

    A base holds every batch committed before it was written, so batches
    written later (including late or replayed ones) are read on top of it.
    """
    bases = _committed(spark, root, _BASE_RE)
    newest = max(bases.values()) if bases else (-1, None)
    paths = ([newest[1]] if bases else []) + committed_batches(spark, root, newest[0])
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def last_batch(spark: SparkSession, root: str) -> int:
    """Highest batch id already committed (or covered by a base), -1 when none."""
    ids = list(_committed(spark, root, _BATCH_RE)) + list(_committed(spark, root, _BASE_RE))
    return max(ids) if ids else -1


def current_view(spark: SparkSession, root: str, schema: T.StructType,
                 keys: list[str]) -> DataFrame:
    """Newest value of every key across the committed micro-batches."""
    rows = read_batches(spark, root, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(writer, checkpoint: str, timeout_s: float | None = None):
    """Start a streaming write that processes all available input, then stops.

    Progress is checkpointed, so running it again later resumes where it
    stopped and only processes new input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
