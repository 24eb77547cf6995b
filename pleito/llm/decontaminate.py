"""Find passages of a benchmark in a corpus by winnowed fingerprints.

Of every few neighbouring word n-grams the one with the lowest hash is kept as
a fingerprint.  Two texts that share a long enough run of words keep the same
fingerprint inside it, so joining fingerprints misses no such run; each match is
then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm import words
from pleito.llm.shared import only, save, with_exact_id

#: Words in a fingerprinted n-gram.
GRAM = 6

#: Slots of the filter that drops most corpus fingerprints before the join; a larger
#: benchmark makes it let more through but never loses a match.
FILTER_BITS = 22

_MARKS = "gram int, print long, place int, context binary"
_NO_CONTEXT = np.uint64(0)


def _winnow(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the lowest n-gram of every ``window`` neighbouring words; the first of equals."""
    place, value = words.grams(found, GRAM)
    n = window - GRAM + 1  # n-grams in a window
    if len(place) < n:
        return place[:0], value[:0]
    # The low bits number the places, so that equal hashes keep their order.
    bits = np.uint64(int(len(place)).bit_length())
    ranked = (value >> bits << bits) | np.arange(len(place), dtype=np.uint64)
    low = ranked[: len(place) - n + 1].copy()
    for k in range(1, n):
        np.minimum(low, ranked[k : len(place) - n + 1 + k], out=low)
    whole = found.row[place[: len(low)]] == found.row[place[n - 1 :]]
    chosen = np.unique(low[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return place[chosen], value[chosen]


def _contexts(found: words.Words, places: np.ndarray, gram: int, window: int) -> list[bytes]:
    """Hashes of the words from ``window - gram`` before each n-gram to as many after it."""
    reach = window - gram
    at = places[:, None] + np.arange(-reach, window)
    inside = (at >= found.first[found.row[places]][:, None]) & (at < found.first[found.row[places] + 1][:, None])
    hashes = np.where(inside, found.hash[np.clip(at, 0, len(found.hash) - 1)], _NO_CONTEXT)
    return [row.tobytes() for row in hashes]


def _columns(batch: pa.RecordBatch, rows: np.ndarray, kept: list[str]) -> list[pa.Array]:
    return [batch.column(name).take(pa.array(rows)) for name in kept]


def _benchmark_prints(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprints of items (item_id, text); an item shorter than ``window`` has one, all of it."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, found in words.word_blocks(batch.column("text"), words.ALPHANUMERIC):
                length = np.diff(found.first)
                place, value = _winnow(found, window)
                parts = [(np.full(len(place), GRAM), place, value, _contexts(found, place, GRAM, window))]
                for size in np.unique(length[(length > 0) & (length < window)]):
                    place, value = words.grams(found, int(size))
                    own = length[found.row[place]] == size
                    place, value = place[own], value[own]
                    parts.append((np.full(len(place), size), place, value, _contexts(found, place, int(size), int(size))))
                for gram, place, value, context in parts:
                    yield pa.RecordBatch.from_arrays([
                        *_columns(batch, start + found.row[place], ["item_id"]),
                        pa.array(length[found.row[place]] < window),
                        pa.array(gram, pa.int32()), pa.array(value.view(np.int64)), pa.array(context, pa.binary()),
                    ], ["item_id", "short", "gram", "print", "item_context"])

    kind = dict(benchmark.dtypes)["item_id"]
    return benchmark.select("item_id", "text").mapInArrow(
        prints, f"item_id {kind}, short boolean, gram int, print long, item_context binary")


def _document_prints(documents: DataFrame, window: int, sizes: list[int], known: np.ndarray) -> DataFrame:
    """One row per document with its word count, and one per fingerprint that ``known`` lets through."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - FILTER_BITS)
        names = ["doc_id", "version", "n_words", "gram", "print", "place", "context"]
        for batch in batches:
            for start, end, found in words.word_blocks(batch.column("text"), words.ALPHANUMERIC):
                rows = np.arange(start, end)
                empty = lambda kind, n=len(rows): pa.nulls(n, kind)
                yield pa.RecordBatch.from_arrays([
                    *_columns(batch, rows, ["doc_id", "version"]), pa.array(np.diff(found.first), pa.int64()),
                    empty(pa.int32()), empty(pa.int64()), empty(pa.int32()), empty(pa.binary())], names)
                for size in [window, *sizes]:
                    place, value = _winnow(found, window) if size == window else words.grams(found, size)
                    gram = GRAM if size == window else size
                    likely = known[value >> shift]
                    place, value = place[likely], value[likely]
                    for k in range(0, len(place), 50_000):
                        p, v = place[k : k + 50_000], value[k : k + 50_000]
                        row = found.row[p]
                        yield pa.RecordBatch.from_arrays([
                            *_columns(batch, start + row, ["doc_id", "version"]), pa.nulls(len(p), pa.int64()),
                            pa.array(np.full(len(p), gram), pa.int32()), pa.array(v.view(np.int64)),
                            pa.array(p - found.first[row], pa.int32()),
                            pa.array(_contexts(found, p, gram, size), pa.binary())], names)

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(prints, f"doc_id {kind}, version long, n_words long, {_MARKS}")


def _extend(matches: DataFrame, window: int) -> DataFrame:
    """Turn fingerprint matches into runs of equal words of at least ``window`` (or a whole short item)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, stop = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            grams = batch.column("gram").to_numpy(False)
            short = batch.column("short").to_numpy(False)
            place = batch.column("place").to_numpy(False).astype(np.int64)
            for is_short, gram in set(zip(short.tolist(), grams.tolist())):
                rows = np.flatnonzero((short == is_short) & (grams == gram))
                read = lambda name: np.frombuffer(
                    b"".join(batch.column(name).take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1)
                own, other = read("context"), read("item_context")
                same = (own == other) & (own != _NO_CONTEXT)
                reach = 0 if is_short else window - gram
                left = np.multiply.accumulate(same[:, reach - 1 :: -1], axis=1).sum(1) if reach else 0
                right = np.multiply.accumulate(same[:, reach:], axis=1).sum(1)
                hit = right + left >= (gram if is_short else window)
                hit &= right >= gram
                begin[rows] = np.where(hit, place[rows] - left, 0)
                stop[rows] = np.where(hit, place[rows] + right, 0)
            kept = np.flatnonzero(stop > begin)
            yield pa.RecordBatch.from_arrays(
                [*_columns(batch, kept, ["doc_id", "version", "item_id"]), pa.array(begin[kept]), pa.array(stop[kept])],
                ["doc_id", "version", "item_id", "begin", "stop"])

    kinds = dict(matches.dtypes)
    return matches.mapInArrow(
        runs, f"doc_id {kinds['doc_id']}, version long, item_id {kinds['item_id']}, begin long, stop long")


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> tuple[DataFrame, DataFrame]:
    """Word counts of all documents, and every run of words they share with the benchmark.

    A run has at least ``window`` words, or is all of a shorter item.  Returns
    (doc_id, version, n_words) with a row for each row of ``documents``, and
    (doc_id, version, item_id, begin, stop) in words from 0.  ``version``
    tells apart texts under the same id.  Null texts have no words.
    """
    items = save(_benchmark_prints(benchmark, window), "benchmark-prints")
    # Both collected sets are bounded: by the window and by the filter's slots.
    sizes = sorted(r.gram for r in items.where("short").select("gram").distinct().collect())
    slots = items.select(F.shiftrightunsigned("print", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots.column("slot").to_numpy()] = True
    prints = save(_document_prints(documents, window, sizes, known), "document-prints")
    # Whole short items and winnowed n-grams of the same length are different matches.
    marks = prints.where("print is not null").withColumn("short", F.octet_length("context") == F.col("gram") * 8)
    runs = _extend(marks.drop("n_words").join(items, ["short", "gram", "print"]), window)
    return prints.where("n_words is not null").select("doc_id", "version", "n_words"), runs


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5) -> DataFrame:
    """How much of every document (doc_id, text) occurs in the benchmark (item_id, text).

    Returns doc_id, n_words, n_hit (words inside shared runs), item_ids (as
    sorted strings), contaminated (hit words make up ``least_percent`` percent).
    Empty and null texts have no words and are clean, items of null text match
    nothing, and an item without id counts its words but is not listed.
    Repeated rows keep a result row each.
    """
    counts, runs = find_overlaps(documents, benchmark, window)
    # Runs of one document and item set collapse first, then overlaps of its runs count once.
    spans = runs.groupBy("doc_id", "version", "begin").agg(
        F.max("stop").alias("stop"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    merged = spans.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("begin", "stop"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    reached = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["stop"]).alias("end"),
            (a["hit"] + F.greatest(s["stop"] - F.greatest(s["begin"], a["end"]), F.lit(0).cast("long"))).alias("hit")),
        lambda a: a["hit"])
    hits = merged.select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), reached.alias("n_hit"), "item_ids")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counts.join(
        hits, counts.doc_id.eqNullSafe(hits._doc) & (counts.version == hits._version), "left",
    ).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with all their columns."""
    return only(documents, contamination(with_exact_id(documents), benchmark).where("not contaminated"))
