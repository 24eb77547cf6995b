"""Group documents whose sets of word 5-grams are similar, by an exact set join.

Shingles are put in one global order, rare ones first.  Sets similar enough
share a shingle early in that order, so only those early ones are indexed.  Most
of these occur in one set only and go as soon as their lists are put together.
Three relations between sets then save work:

* Index lists know the position of a shingle in each set, so a pair that cannot
  reach the threshold from there on is skipped.
* Every set is first compared with the likeliest of the few sets that lead its
  lists.  Sets already in one group need no further comparison, and only lists
  that still hold sets of several groups are searched in full.
* Sets linked to one hub are met through it.  A set that is similar to one of
  them, but not to the hub, shares a shingle with it that the hub has not, so
  only sets that differ from the hub in the same way are compared.
* A small sketch of each set tells how much two sets differ at least.  Whole
  sets are compared only where the sketches allow for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm import words
from pleito.llm.components import connect
from pleito.llm.shared import forget, only, save, with_exact_id

SHINGLE = 5

#: Percent of the union that two sets must share.
LEAST = 75

#: Bytes of a shingle's hash by which two sets are compared.
HASH_BYTES = 5

#: Slots in which shingles are counted to order them from rare to frequent.
COUNT_BITS = 16

#: Index entries that a task packs at once, and how many go to one bucket of lists.
PACKED = 1 << 20
BUCKET = 1 << 18

#: A set is first compared with so many leaders.
LIKELIEST = 2

#: Two sets meet once if they share one of their first so many index lists.
HEAD = 8

#: Bits of the table that tells which texts are needed again.
WANTED_BITS = 25


def _sets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of each row, in order of both; a text too short is one shingle."""
    length = np.diff(found.first)
    rows, values = [], []
    for size in range(1, SHINGLE + 1):
        place, value = words.grams(found, size)
        row = found.row[place]
        if size < SHINGLE:
            row, value = row[length[row] == size], value[length[row] == size]
        rows.append(row)
        values.append(value)
    return _ordered(np.concatenate(rows), np.concatenate(values))


def _ordered(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by_value = np.argsort(value)
    order = by_value[np.argsort(row[by_value].astype(np.uint16), kind="stable")]  # blocks have under 2 ** 16 rows
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _set_ids(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and id of each row's set; equal sets have equal ids, the empty set has 0."""
    size = np.bincount(row, minlength=rows)
    ids = np.zeros(rows, np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        starts = np.concatenate([[0], np.cumsum(size[filled])[:-1]])
        ids[filled] = words.mix(np.add.reduceat(words.mix(value), starts) + size[filled].astype(np.uint64))
    return size, ids.view(np.int64)


def _sketches(row: np.ndarray, value: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each of two to four bits a shingle."""
    bits = np.int64(1) << np.maximum(6, np.ceil(np.log2(np.maximum(2 * size, 1)))).astype(np.int64)
    ends = np.cumsum(bits)
    place = (ends - bits)[row] + (value & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=int(ends[-1])) & 1).astype(np.uint8))
    return [packed[(e - n) // 8 : e // 8].tobytes() for e, n in zip(ends.tolist(), bits.tolist())]


def _least_difference(one: pa.Scalar, other: pa.Scalar) -> int:
    """Number of shingles, at least, that only one of two sets has, by their sketches."""
    one, other = (np.frombuffer(s.as_buffer(), np.uint8) for s in (one, other))
    n = min(len(one), len(other))  # the longer one, folded, is what fewer bits would have given
    one, other = (np.bitwise_xor.reduce(s.reshape(-1, n), axis=0) for s in (one, other))
    return int(np.bitwise_count(one ^ other).sum())


def _describe(documents: DataFrame) -> DataFrame:
    """A row per document (doc_id, version, n_shingles, set_id, sketch), and rows (slot, n) that count shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        names = ["doc_id", "version", "n_shingles", "set_id", "sketch", "slot", "n"]
        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type
            for start, end, found in words.word_blocks(batch.column("text"), words.SPACED):
                row, value = _sets(found)
                size, ids = _set_ids(row, value, end - start)
                counts += np.bincount((value >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, end - start), batch.column("version").slice(start, end - start),
                    pa.array(size), pa.array(ids), pa.array(_sketches(row, value, size), pa.binary()), pa.nulls(end - start, pa.int32()), pa.nulls(end - start, pa.int64()),
                ], names)
        slots = np.flatnonzero(counts)
        if len(slots):
            empty = lambda t: pa.nulls(len(slots), t)
            yield pa.RecordBatch.from_arrays([
                empty(kind), empty(pa.int64()), empty(pa.int64()), empty(pa.int64()), empty(pa.binary()), pa.array(slots, pa.int32()),
                pa.array(counts[slots])], names)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, f"doc_id {kind}, version long, n_shingles long, set_id long, sketch binary, slot int, n long")


def _frequency_classes(described: DataFrame) -> tuple[np.ndarray, int]:
    """Class (0 to 63) of each slot by how far its count exceeds the usual one, and the sum of counts; the table has fixed size."""
    sums = described.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS)
    counts[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    usual = max(1.0, float(np.median(counts)))
    return np.clip(np.round(8 * np.log2(np.maximum(counts, 1) / usual)) + 8, 0, 63).astype(np.uint64), int(counts.sum())


def _packed(values: np.ndarray) -> np.ndarray:
    """The lowest ``HASH_BYTES`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def _unpacked(packed: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = packed.reshape(-1, HASH_BYTES)
    return wide.view("<u8")[:, 0]


def _early_shingles(documents: DataFrame, classes: np.ndarray, buckets: int) -> DataFrame:
    """Early shingles of every set, as (bucket, entries); an entry is a shingle, set_id, size and place."""

    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        token, ids, size, place = map(np.concatenate, zip(*parts))
        bucket = (token % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, token, ids = bucket[order], _packed(words.mix(token[order])), ids[order]
        size, place = size[order].astype(np.int32), place[order].astype(np.int32)
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
        entries = [b"".join(column[i:j].tobytes() for column in (ids, size, place, token)) for i, j in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(entries, pa.binary())], ["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for start, end, found in words.word_blocks(batch.column("text"), words.SPACED):
                row, value = _sets(found)
                size, ids = _set_ids(row, value, end - start)
                token = classes[(value >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(57) | value >> np.uint64(7)
                row, token = _ordered(row, token)
                size = np.bincount(row, minlength=end - start)
                place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
                early = np.flatnonzero(place <= size[row] - (LEAST * size[row] + 99) // 100)
                parts.append((token[early], ids[row[early]], size[row[early]], place[early]))
                held += len(early)
                if held >= PACKED:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return documents.select("text").mapInArrow(run, "bucket int, entries binary")


def _lists(token: np.ndarray, ids: np.ndarray, size: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the entries in lists of two sets or more, and where each list starts and how long it is."""
    order = np.lexsort((place, ids, token))
    token, ids = token[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (token[1:] != token[:-1]) | (ids[1:] != ids[:-1])
    order, token = order[new], token[new]
    start = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    length = np.diff(start, append=len(token))
    order, length = order[np.repeat(length > 1, length)], length[length > 1]
    return order, np.cumsum(length) - length, length


def _index_lists(early: DataFrame) -> DataFrame:
    """Index lists of two sets or more (token, set_id, size, place), and rows (set_id, leader) of sets to compare first."""

    def lists(bucket: int, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        columns = []
        for part in parts:
            n = len(part) // (16 + HASH_BYTES)
            columns.append((_unpacked(part[16 * n :]), part[: 8 * n].view(np.int64), part[8 * n : 12 * n].view(np.int32), part[12 * n : 16 * n].view(np.int32)))
        token, ids, size, place = map(np.concatenate, zip(*columns))
        order, start, length = _lists(token, ids, size, place)
        if not len(order):
            return
        token, ids, size, place = token[order], ids[order], size[order].astype(np.int64), place[order].astype(np.int64)
        names = ["token", "set_id", "size", "place", "leader"]
        yield pa.RecordBatch.from_arrays([
            pa.array(token.view(np.int64) | bucket << 8 * HASH_BYTES), pa.array(ids), pa.array(size, pa.int32()),
            pa.array(place, pa.int32()), pa.nulls(len(ids), pa.int64())], names)
        met = []
        number, rank = np.repeat(np.arange(len(start)), length), words.mix(ids.view(np.uint64))
        # Two sets lead a list: one with few rarer shingles, as what copies have in common has, and any other.
        for before in (place, np.zeros_like(place)):
            first = np.repeat(np.lexsort((rank, before, number))[start], length)
            ahead = np.minimum(size - place, size[first] - place[first])
            alike = (ids != ids[first]) & ((100 + LEAST) * ahead >= LEAST * (size + size[first]))
            met.append(np.stack([ids[alike], ids[first[alike]]]))
        one, other = np.unique(np.concatenate(met, axis=1), axis=1)
        empty = lambda t: pa.nulls(len(one), t)
        yield pa.RecordBatch.from_arrays([
            empty(pa.int64()), pa.array(one), empty(pa.int32()), empty(pa.int32()), pa.array(other)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts = None, []
        for batch in batches:
            for bucket, entries in zip(batch.column("bucket").to_pylist(), batch.column("entries")):
                if bucket != at and parts:
                    yield from lists(at, parts)
                    parts = []
                at = bucket
                parts.append(np.frombuffer(entries.as_buffer(), np.uint8).copy())
        if parts:
            yield from lists(at, parts)

    return early.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "token long, set_id long, size int, place int, leader long")


def _wanted(versions: DataFrame) -> np.ndarray:
    """Table of fixed size with a bit for each of ``versions``; others may have one too."""
    slot = F.pmod("version", F.lit(1 << WANTED_BITS))
    parts = versions.groupBy(F.shiftright(slot, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(version, 64) as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << WANTED_BITS - 6, np.int64)
    table[parts.column("part").to_numpy()] = parts.column("bits").to_numpy()
    return table


def _shingles(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """All shingle hashes of each set whose text is wanted, in order, as (set_id, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("version").to_numpy() & ((1 << WANTED_BITS) - 1)
            needed = pa.array((wanted[slot >> 6] >> (slot & 63) & 1).astype(bool))
            for start, end, found in words.word_blocks(batch.column("text").filter(needed), words.SPACED):
                row, value = _sets(found)
                size, ids = _set_ids(row, value, end - start)
                packed = _packed(value >> np.uint64(64 - 8 * HASH_BYTES))
                parts = [packed[e - n : e].tobytes() for e, n in zip(np.cumsum(size), size)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(parts, pa.binary())], ["set_id", "shingles"])

    return documents.select(F.xxhash64("text").alias("version"), "text").mapInArrow(run, "set_id long, shingles binary")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, least) that may share ``least`` percent by their sketches, with the ``apart`` of 1000 shingles that differ at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([_least_difference(x, y) for x, y in zip(batch.column("x"), batch.column("y"))], np.int64)
            both, least = batch.column("both").to_numpy(), batch.column("least").to_numpy().astype(np.int64)
            rows = pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), batch.column("least"), pa.array(1000 * differ // both)], ["a", "b", "least", "apart"])
            yield rows.filter(pa.array((100 + least) * differ <= (100 - least) * both))

    one, other = (sets.select(F.col("set_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(s)) for k, s in ("ax", "by"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "least", "x", "y", (F.col("n_a") + F.col("n_b")).alias("both")).mapInArrow(
        run, "a long, b long, least int, apart long")


def _whole_sets(needed: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """All shingles of each set in ``needed`` (set_id), as (set_id, shingles)."""
    shingles = _shingles(documents, _wanted(sets.join(needed.distinct(), "set_id", "left_semi")))
    return save(shingles.dropDuplicates(["set_id"]), "shingles")


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by all their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (_unpacked(np.frombuffer(s.as_buffer(), np.uint8)) for s in (x, y))
                both = len(np.intersect1d(x, y))
                kept.append(100 * both >= LEAST * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return save(pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b").select(
        "a", "b", "x", "y").mapInArrow(run, "a long, b long"), "links")


def _likeliest(listed: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidates (a, b): each set with those leaders of its index lists that its sketch is closest to."""
    met = listed.where("leader is not null").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    best = F.slice(F.sort_array(F.collect_list(F.struct("apart", "b"))), 1, LIKELIEST)
    close = _differences(met.withColumn("least", F.lit(LEAST)), sets).groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _hubs(links: DataFrame) -> DataFrame:
    """For each linked set the ``hub``: of itself and the sets it is linked to, the one with most links."""
    both = links.union(links.select("b", "a"))
    degrees = both.groupBy("b").agg(F.count("*").alias("n"))
    around = both.union(degrees.select("b", "b")).join(degrees, "b")
    return around.groupBy(F.col("a").alias("set_id")).agg(F.max(F.struct("n", "b")).alias("hub")).select("set_id", F.col("hub.b").alias("hub"))


def _mixed_lists(listed: DataFrame, links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Index lists that hold sets of several groups so far, with each set's ``root`` and ``hub``, the
    ``main`` group of the list, and the ``head``: the set's first such lists."""
    known = connect(links).toDF("set_id", "root").join(hubs, "set_id")
    grouped = listed.join(known, "set_id", "left").withColumns({k: F.coalesce(k, "set_id") for k in ("root", "hub")})
    parts = grouped.groupBy("token", "root").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("token").agg(F.count("*").alias("groups"), F.max(F.struct("n", "root")).alias("main")).where("groups > 1")
    mixed = save(grouped.join(mixed.select("token", F.col("main.root").alias("main")), "token"), "mixed-lists")
    first = F.slice(F.sort_array(F.collect_list(F.struct("place", "token"))), 1, HEAD)
    heads = mixed.groupBy("set_id").agg(first.alias("head")).select("set_id", F.col("head.token").alias("head"))
    headed = save(mixed.join(heads, "set_id"), "mixed-lists")
    forget(mixed)
    return headed


def _links_between_groups(mixed: DataFrame) -> DataFrame:
    """Candidates (a, b, least) whose sets are in different groups so far.

    Sets of a list that have one hub are met as one: b is their hub then, and
    ``least`` the percent that a shares with it if a is similar to any of them.
    """
    alone = F.count("*") == 1
    met = mixed.groupBy("token", "root", "hub", "main").agg(
        F.when(alone, F.min("set_id")).alias("one"), F.when(alone, F.any_value("head")).alias("head"),
        F.min("size").alias("size"), F.max(F.col("size") - F.col("place")).alias("ahead"))
    # Of each list, the sets outside its largest group are compared with all others.
    outside = mixed.where("root <> main").select("token", *[F.col(c).alias(f"_{c}") for c in ("set_id", "size", "place", "root", "head")])
    # At the first shingle that two sets have in common, all others must still lie ahead.
    alike = (100 + LEAST) * F.least("ahead", F.col("_size") - F.col("_place")) >= LEAST * (F.col("size") + F.col("_size"))
    once = (F.col("root") == F.col("main")) | (F.col("root") < F.col("_root"))
    # Heads are in the order of all shingles, so the first list in both is the first that two sets share.
    first = F.coalesce(F.get(F.array_intersect("head", "_head"), F.lit(0)), F.col("token")) == F.col("token")
    pairs = met.join(outside, "token").where((F.col("root") != F.col("_root")) & once & alike & first)
    # Two sets that are both at most 25 percent apart from a third are at most 50 percent apart.
    least = F.when(F.col("one").isNull(), 2 * LEAST - 100).otherwise(LEAST)
    return pairs.groupBy(F.col("_set_id").alias("a"), F.coalesce("one", "hub").alias("b")).agg(F.min(least).alias("least"))


def _beside_hubs(near: DataFrame, members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Candidates (a, b): sets ``near`` a hub (set_id, hub), but not similar to it, with the ``members`` linked to it.

    What a and b share within the hub is no more than a shares with the hub.  If
    that is too little for a link, they share a shingle that the hub has not.  It
    can be enough only if b is smaller than the hub; such pairs meet by b's size.
    """

    def keys(x: np.ndarray, hub: np.ndarray, member: bool) -> np.ndarray:
        beyond = np.setdiff1d(x, hub, assume_unique=True).astype(np.int64)
        if member:
            return np.append(beyond, -len(x))
        within = len(x) - len(beyond)
        if 100 * within >= LEAST * (len(hub) + len(beyond)):
            return beyond[:0]
        smallest = (LEAST * len(hub) + 99) // 100
        enough = (100 + LEAST) * within // LEAST - len(x)  # the largest b for which the hub's part is enough
        wanted = -(-LEAST * (len(x) + max(smallest, enough + 1)) // (100 + LEAST)) - within
        return np.append(np.sort(beyond)[: max(0, len(beyond) - wanted + 1)], -np.arange(smallest, enough + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y, member in zip(batch.column("x"), batch.column("y"), batch.column("member").to_pylist()):
                found.append(keys(*(_unpacked(np.frombuffer(s.as_buffer(), np.uint8)) for s in (x, y)), member))
            row = pa.array(np.repeat(np.arange(len(found)), np.array([len(f) for f in found], np.int64)))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(row) for c in ("set_id", "hub", "member")), pa.array(np.concatenate([np.empty(0, np.int64), *found]))],
                ["set_id", "hub", "member", "key"])

    both = near.withColumn("member", F.lit(False)).union(members.withColumn("member", F.lit(True)))
    keyed = save(both.join(shingles.toDF("set_id", "x"), "set_id").join(shingles.toDF("hub", "y"), "hub").select(
        "set_id", "hub", "member", "x", "y").mapInArrow(run, "set_id long, hub long, member boolean, key long"), "beside-hubs")
    one, other = (keyed.where(F.col("member") == m).select("hub", "key", F.col("set_id").alias(c)) for m, c in ((False, "a"), (True, "b")))
    found = save(one.join(other, ["hub", "key"]).select("a", "b").distinct(), "candidates")
    forget(keyed)
    return found


def _all_links(listed: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets into groups.

    Sets in one group need no further comparison, so each is first compared
    with a few that lead its lists.  ``listed`` is deleted once it has been read.
    """
    likely = save(_likeliest(listed, sets), "candidates")
    shingles = _whole_sets(likely.select(F.explode(F.array("a", "b")).alias("set_id")), documents, sets)
    links = _similar(likely, shingles)
    forget(likely)
    forget(shingles)
    hubs = save(_hubs(links), "hubs")
    mixed = _mixed_lists(listed.where("leader is null").drop("leader"), links, hubs)
    forget(listed)
    rest = save(_differences(_links_between_groups(mixed), sets).drop("apart"), "candidates")
    forget(mixed)
    near = rest.where(F.col("least") < LEAST).select(F.col("a").alias("set_id"), F.col("b").alias("hub"))
    members = hubs.where("set_id <> hub").join(near.select("hub").distinct(), "hub").select("set_id", "hub")
    shingles = _whole_sets(rest.select(F.explode(F.array("a", "b")).alias("set_id")).union(members.select("set_id")), documents, sets)
    beside = _beside_hubs(near, members, shingles)
    close = _differences(beside.withColumn("least", F.lit(LEAST)), sets).select("a", "b")
    links = links.union(_similar(rest.select("a", "b").union(close), shingles))
    for table in (rest, hubs, shingles, beside):
        forget(table)
    return links


def similar_groups(documents: DataFrame) -> DataFrame:
    """Group all rows of ``documents`` (doc_id, text) by the similarity of their texts.

    Words are what ASCII white space separates, A-Z in lower case.  Returns
    doc_id, n_shingles and component_id, the lowest doc_id that links lead to;
    two texts are linked if they share 75 percent of the union of their
    shingles.  A text of fewer than five words is one shingle; a null, empty or
    blank text has none and its own id.  Repeated rows keep a result row each.
    Sets are told apart by 64-bit hashes, the shingles of two sets by 40 bits.
    """
    described = save(_describe(documents), "shingle-sets")
    classes, shingles = _frequency_classes(described)
    early = _early_shingles(documents, classes, min(1 << 23, max(1 << 10, shingles // BUCKET)))
    listed = save(_index_lists(early), "index-lists")
    sets = save(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("version", "n_shingles", "sketch")).alias("text")).select("set_id", "text.*"), "sets")
    members = save(described.where("slot is null").select("doc_id", "n_shingles", "set_id"), "members")
    forget(described)
    links = _all_links(listed, documents, sets)
    forget(sets)
    roots = connect(links)
    grouped = members.join(roots.toDF("set_id", "root"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root"))
    grouped = save(grouped, "groups")
    forget(members)
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The row of lowest doc_id in each group of similar texts, with all its columns.

    Texts without words have no group and stay.  Of rows that repeat both id
    and text one stays.
    """
    groups = similar_groups(with_exact_id(documents))
    first = only(documents, groups.where("component_id = doc_id"))
    return first.withColumn("_version", F.xxhash64("text")).dropDuplicates(["doc_id", "_version"]).drop("_version")
