"""Draw documents that resemble a target collection, by importance weights of hashed n-grams.

An n-gram's bucket gains what it is more frequent in the target than in the
documents.  A document's weight is the sum of its n-grams' gains.  Random noise
from its id is added, so that the highest scores are a weighted draw without
replacement.

Each block of text interns its n-grams in an open-addressed table: xxhash64
keys lead to a slot, equal bytes confirm it.  So an n-gram's bucket is worked
out once per block, and its occurrences share one slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import save

BUCKETS = 10_000
LONGEST = 3
#: Words whose n-grams share a table; a longer text goes on in the next one.
BLOCK_WORDS = 40_000
_PIECE_BYTES = 1 << 18

#: Capitals to small letters, anything in ASCII but letters and digits to a space.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

#: Primes of xxhash64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def keys(text: bytes, lanes: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """xxhash64 of every piece ``text[begin:stop]``; ``lanes`` holds 8 bytes from every place on.

    Pieces under 32 bytes, nearly all, are hashed together, 8 bytes at a time.
    """
    size = stop - begin
    found = _P5 + size.astype(np.uint64)
    for k in range(3):
        on = np.flatnonzero(size >= 8 * k + 8)
        found[on] = _turn(found[on] ^ _turn(lanes[begin[on] + 8 * k] * _P2, 31) * _P1, 27) * _P1 + _P4
    on = np.flatnonzero(size & 4)
    found[on] = _turn(found[on] ^ (lanes[begin[on] + (size[on] & -8)] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    for k in range(3):
        on = np.flatnonzero(size & 3 > k)
        found[on] = _turn(found[on] ^ (lanes[begin[on] + (size[on] & -4) + k] & np.uint64(255)) * _P5, 11) * _P1
    found = (found ^ (found >> np.uint64(33))) * _P2
    found = (found ^ (found >> np.uint64(29))) * _P3
    found ^= found >> np.uint64(32)
    long = np.flatnonzero(size >= 32)
    found[long] = [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(begin[long].tolist(), stop[long].tolist())]
    return found


def _moved(most: int) -> np.ndarray:
    """What each byte of a CRC-32 becomes when 0 to ``most`` zero bytes follow: [zero bytes, byte's place, byte]."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    found = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(most):
        found.append(table[found[-1] & 255] ^ (found[-1] >> 8))
    return np.array(found)


_MOVED = _moved(63)


def _joined(first: np.ndarray, second: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """CRC-32 of two joined pieces from their own ones; ``size`` is the second's, under 64 bytes."""
    found = second.copy()
    for k in range(4):
        found ^= _MOVED[size, k, (first >> np.uint32(8 * k)) & 255]
    return found


class Table(NamedTuple):
    """N-grams of a block: their ``row`` and ``slot`` per occurrence; ``bucket`` and ``count`` per slot."""

    row: np.ndarray
    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def _equal(lanes: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether ``size`` bytes from ``a`` and from ``b`` are equal; ``lanes`` holds 8 bytes from every place on."""
    equal, left, at = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(left):
        differ = lanes[a[left] + at] ^ lanes[b[left] + at]
        short = size[left] - at < 8
        differ[short] &= (np.uint64(1) << (8 * (size[left[short]] - at)).astype(np.uint64)) - np.uint64(1)
        equal[left[differ != 0]] = False
        at += 8
        left = left[(differ == 0) & (size[left] > at)]
    return equal


def intern(text: bytes, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every piece ``text[begin:stop]``, equal pieces alike, and the piece that holds each slot (-1: none)."""
    lanes = np.ndarray(len(text) + 1, np.uint64, text + bytes(8), strides=(1,))
    key = keys(text, lanes, begin, stop)
    last = np.uint64((1 << (2 * len(begin)).bit_length()) - 1)
    size, holder = stop - begin, np.full(int(last) + 1, -1)
    slot, left = (key & last).astype(np.int64), np.arange(len(begin))
    while len(left):
        at = slot[left]
        free = holder[at] < 0
        holder[at[free]] = left[free]  # of several claims on a slot the last stands
        held = holder[at]
        same = held == left
        alike = np.flatnonzero(~same & (key[held] == key[left]) & (size[held] == size[left]))
        same[alike] = _equal(lanes, begin[held[alike]], begin[left[alike]], size[left[alike]])
        left = left[~same]
        slot[left] = (slot[left] + 1) & int(last)
    return slot, holder


def _table(words: list[bytes], row: np.ndarray, old: int) -> Table:
    """The n-grams of ``words`` that end behind the first ``old`` ones."""
    text = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    stop = np.cumsum(size + 1) - 1
    begin, spans = stop - size, []
    for n in range(1, LONGEST + 1):
        first = np.arange(max(0, old - n + 1), len(words) - n + 1)
        first = first[row[first] == row[first + n - 1]]
        spans.append((first, first + n - 1))
    first, last = (np.concatenate(x) for x in zip(*spans))
    slot, holder = intern(text, begin[first], stop[last])
    used = np.flatnonzero(holder >= 0)
    first_used, last_used = first[holder[used]], last[holder[used]]
    # The checksum of an n-gram follows from those of its words.
    own = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    checksum = own[first_used]
    for k in range(1, LONGEST):
        on = np.flatnonzero(last_used - first_used >= k)
        word = first_used[on] + k
        spaced = _joined(checksum[on], np.full(len(on), zlib.crc32(b" "), np.uint32), 1)
        checksum[on] = _joined(spaced, own[word], np.minimum(size[word], 63))
    longer = np.cumsum(np.append(0, size > 63))
    long = np.flatnonzero(longer[last_used + 1] > longer[first_used])
    checksum[long] = [zlib.crc32(text[a:b]) for a, b in zip(begin[first_used[long]].tolist(), stop[last_used[long]].tolist())]
    bucket = np.zeros(len(holder), np.int64)
    bucket[used] = checksum % BUCKETS
    return Table(row[first], slot, bucket, np.bincount(slot, minlength=len(holder)))


def tables(texts: Iterable[str | None]) -> Iterator[Table]:
    """The n-grams of all ``texts``, in blocks; null has none."""
    words: list[bytes] = []
    rows: list[tuple[int, int]] = []
    old = 0

    def table() -> Table:
        return _table(words, np.repeat(*np.array(rows).T), old)

    for row, text in enumerate(texts):
        data, at = (text or "").encode().translate(_PLAIN), 0
        while at < len(data):
            end = data.find(b" ", at + _PIECE_BYTES)
            end = len(data) if end < 0 else end
            found = data[at:end].split()
            words += found
            rows.append((row, len(found)))
            at = end
            if len(words) >= BLOCK_WORDS:
                yield table()
                # The next words of this text still form n-grams with its last ones.
                own = sum(n for r, n in rows if r == row) if at < len(data) else 0
                old = min(own, LONGEST - 1)
                words = words[len(words) - old :]
                rows = [(row, old)]
    if len(words) > old:
        yield table()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket; every task passes on one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in tables(x.as_py() for x in batch.column(0)):
                total += np.bincount(t.bucket, t.count, BUCKETS).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, from smoothed counts."""
    all_documents, all_target = int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(documents.tolist(), target.tolist())])


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` of every document, with its ``doc_id``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            words, weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
            features = np.zeros(size, np.int64)
            for t in tables(x.as_py() for x in batch.column("text")):
                weight += np.bincount(t.row, gain[t.bucket[t.slot]], size).astype(np.int64)
                features += np.bincount(t.row, minlength=size)
            # A text of n > 1 words has n words, n - 1 pairs and n - 2 triples.
            words = np.where(features < LONGEST, np.minimum(features, 1), features // LONGEST + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def _numbered(table: DataFrame, *order) -> DataFrame:
    """``table`` with ``place``, from 1, in the given order.

    Spark sorts by ranges.  A row's place follows from its place in its range
    and the number of rows in earlier ranges, so no task sees them all.
    """
    rows = save(table.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33).cast("int")
    sizes = {r.part: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0)))]).tolist()
    start = F.element_at(F.lit(before).cast("array<long>"), part + 1)
    return rows.withColumn("place", start + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and rank of every document for a draw that resembles ``target``.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn: those of highest score, ties to the smaller id.
    ``rank`` counts them from 1 and is null for all others.  Null and empty
    texts weigh 0; repeated rows are drawn each on their own.
    """
    weighed = save(weigh(documents, gains(bucket_counts(documents), bucket_counts(target))), "weights")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    able = F.col("n_words") >= least_words
    drawn = percent * weighed.where(able).count() // 100
    ordered = _numbered(weighed.withColumn("score", score), (~able).asc(), F.desc("score"), "doc_id")
    return ordered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"), "n_words")


def draw(documents: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The drawn rows of ``documents`` with all their columns; rows of one id are drawn together, those without one never."""
    drawn = resample(documents, target, percent).where("rank is not null").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)
