"""Cut a table into shards of near equal size along the order of a key.

Splitters come from a sample in which a record's chance grows with its size;
ranges that turn out overfull get more splitters of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito.llm.shared import save

#: Records drawn for each range that is to be cut out.
SAMPLES_PER_RANGE = 32


def _splitters(records: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """``ranges - 1`` quantile boundaries of a size-weighted sample of (key, tie)."""
    chance = (F.pmod(F.xxhash64("key", "tie", F.lit(1)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    drawn = (
        records.select("key", "tie", (-F.log(chance) / F.col("size")).alias("turn"))
        .orderBy("turn", "key", "tie").limit(ranges * SAMPLES_PER_RANGE).collect()
    )
    found = sorted((r.key, r.tie) for r in drawn)
    return [found[len(found) * k // ranges] for k in range(1, ranges)] if found else []


def _ranges_of(keys: np.ndarray, ties: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Number of bounds at or below each (key, tie)."""
    at = np.array([k for k, _ in bounds], np.int64)
    order = np.array([t for _, t in bounds], np.int64)
    low, high = np.searchsorted(at, keys, "left"), np.searchsorted(at, keys, "right")
    for bound in np.unique(low[low < high]):
        same = np.flatnonzero((low == bound) & (high > bound))
        stop = high[same[0]]
        low[same] = bound + np.searchsorted(order[bound:stop], ties[same], "right")
    return low


def _with_range(records: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    schema = f"{', '.join(f'`{n}` {t}' for n, t in records.dtypes if n != 'range')}, range int"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = _ranges_of(b.column("key").to_numpy(False), b.column("tie").to_numpy(False), bounds)
            kept = [n for n in b.schema.names if n != "range"]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in kept), pa.array(found, pa.int32())], [*kept, "range"])

    return records.mapInArrow(place, schema)


def shard(records: DataFrame, shards: int, ranges_per_shard: int = 8, slack: float = 0.01) -> DataFrame:
    """Give every record a ``shard`` from 0 and a gapless ``slot`` in it.

    ``records`` has ``key`` and ``tie`` (long, never null) and ``size`` (long,
    above 0); other columns pass through.  Shards follow the order of (key,
    tie) and differ in size by about one record.  Records of equal key share
    a shard unless together they exceed ``slack`` of one.  Full repeats of a
    record are records of their own; an empty table stays empty.
    """
    records = save(records, "records")
    total, count = records.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return records.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    wanted = shards * ranges_per_shard
    # A bound with the lowest tie keeps a key whole.
    lowest = -(1 << 63)
    bounds = sorted({(key, lowest) for key, _ in _splitters(records, wanted)})
    while True:
        placed = _with_range(records, bounds)
        sums = {r["range"]: (r.rows, r.bytes) for r in placed.groupBy("range").agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()}
        full = {r: max(1, round(max(rows / count, size / total) * wanted)) for r, (rows, size) in sums.items()
                if rows > 1 and max(rows / count, size / total) * wanted > 4}
        more = set(bounds)
        if full:
            more |= set(_splitters(placed.where(F.col("range").isin(list(full))), sum(full.values()) + 1))
        if len(more) == len(bounds):  # equal records cannot be told apart any further
            break
        bounds = sorted(more)
    offsets, rows_before, bytes_before = [], 0, 0
    for k in range(len(bounds) + 1):
        offsets.append((rows_before, bytes_before))
        rows_before, bytes_before = rows_before + sums.get(k, (0, 0))[0], bytes_before + sums.get(k, (0, 0))[1]
    before = lambda i: F.element_at(F.lit([o[i] for o in offsets]).cast("array<long>"), F.col("range") + 1)
    order = Window.partitionBy("range").orderBy("key", "tie")
    equal = Window.partitionBy("range", "key")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = placed.select(
        "*", (before(0) + F.row_number().over(order) - 1).alias("_row"), (before(1) + running).alias("_end"))
    grouped = numbered.select(
        "*", F.sum("size").over(equal).alias("_group"), F.max("_end").over(equal).alias("_group_end"))
    whole = F.col("_group") <= F.lit(slack * total / shards)
    middle = F.when(whole, 2 * F.col("_group_end") - F.col("_group")).otherwise(2 * F.col("_end") - F.col("size"))
    placed = save(grouped.select(
        *[c for c in records.columns], "_row",
        F.least(F.floor(middle * (shards / (2 * total))), F.lit(shards - 1)).cast("int").alias("shard")), "shards")
    first = {r["shard"]: r.row for r in placed.groupBy("shard").agg(F.min("_row").alias("row")).collect()}
    starts = F.lit([first.get(k, 0) for k in range(shards)]).cast("array<long>")
    return placed.select(*records.columns, "shard", (F.col("_row") - F.element_at(starts, F.col("shard") + 1)).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Shards of near equal bytes for documents (doc_id, text), equal texts side by side.

    A document's size is its text in UTF-8 plus 8 bytes; a null text counts as
    empty.  Rows with a null id sort first.  Columns beyond these two are not
    looked at.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("tie"))
    return shard(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
