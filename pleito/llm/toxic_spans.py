"""Toxic words and documents, by a linear-chain conditional random field over words.

Only whole documents carry labels, so words are labelled first: a word of a
toxic document counts as toxic if it, or its stem, is found mostly in toxic
documents.  The field learns from these labels which words, stems and
neighbours belong to toxic spans.  The chances that it gives to the words of a
text make up the text's score and mark the offending places.

A text without a word, or null, gets the score of a text in which nothing is
toxic.  Repeated rows are scored each, and taught once.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import save

WORD = re.compile(r"\w+")
SLOTS = 1 << 18
#: Words in a training run.
RUN_WORDS = 32
#: Words whose chances are worked out together; a longer text is taken alone and whole, at about 100 bytes a word.
BLOCK_WORDS = 100_000
#: Words whose weights a task remembers.
KNOWN_WORDS = 500_000
_STEMS = range(3, 8)


class Model(NamedTuple):
    """Weights of hashed features, the field's ``moves`` between clean (0) and toxic (1), and the weights of a text's summary."""

    weights: np.ndarray
    moves: np.ndarray
    summary: np.ndarray


def _terms(word: str) -> list[str]:
    """A word and its stems; the mark at the end tells the whole word from a stem."""
    return [word + "$", *{word[:k] for k in _STEMS if len(word) >= k}]


def _slots(word: str) -> list[int]:
    """Feature slots of a word: any word, whole, stems and ending, then whole and stem as the word before and after another."""
    text = word.encode("utf-8", "replace")
    whole, *stems = zlib.crc32(text), *[zlib.crc32(text[:k], k) for k in _STEMS]
    features = 0, whole, *stems, zlib.crc32(text[-3:], 1), whole ^ 0x5A5A5, stems[2] ^ 0x5A5A5, whole ^ 0xA5A5A, stems[2] ^ 0xA5A5A
    return [f % SLOTS for f in features]


_OWN, _BEFORE, _AFTER = slice(0, 8), slice(8, 10), slice(10, 12)


# The field --------------------------------------------------------------------

def _fractions(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) from x = 0, in about 2 sqrt(n) array steps.

    The sequence is cut into blocks.  Each block's steps are first joined into
    one, which tells where the next block starts.
    """
    n = len(a)
    size = int(n**0.5) + 1
    blocks = -(-n // size)

    def in_steps(x: np.ndarray, fill: float) -> np.ndarray:
        return np.ascontiguousarray(np.append(x, np.full(size * blocks - n, fill)).reshape(blocks, size).T)

    a, b, c, d = in_steps(a, 1), in_steps(b, 0), in_steps(c, 0), in_steps(d, 1)
    p, q, r, s = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for k in range(size):
        p, q, r, s = a[k] * p + b[k] * r, a[k] * q + b[k] * s, c[k] * p + d[k] * r, c[k] * q + d[k] * s
        total = p + q + r + s
        p, q, r, s = p / total, q / total, r / total, s / total
    x, starts = 0.0, []
    for k in range(blocks):
        starts.append(x)
        x = (p[k] * x + q[k]) / (r[k] * x + s[k])
    x, found = np.array(starts), np.empty((size, blocks))
    for k in range(size):
        x = found[k] = (a[k] * x + b[k]) / (c[k] * x + d[k])
    return found.T.ravel()[:n]


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic label at each word, given the words up to it and given those after it.

    ``scores`` are log odds by the words alone, ``first`` marks where texts
    begin, as if after a clean word.  The product of both odds is the odds given
    the whole text.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    last = np.append(first[1:], True)
    step = np.exp(moves)
    upto = _fractions(
        np.where(first, 0, odds * step[1, 1]), odds * step[0, 1],
        np.where(first, 0, step[1, 0]), np.full(len(odds), step[0, 0]))
    following = np.append(odds[1:], 1.0)
    after = _fractions(
        np.where(last, 0, following * step[1, 1])[::-1], np.where(last, 1, step[1, 0])[::-1],
        np.where(last, 0, following * step[0, 1])[::-1], np.where(last, 1, step[0, 0])[::-1])[::-1]
    return upto, after


def _neighbours(own: np.ndarray, before: np.ndarray, after: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of each word from itself, the word before it and the word after it in the same text."""
    scores = own.copy()
    scores[1:] += np.where(first[1:], 0, before[:-1])
    scores[:-1] += np.where(first[1:], 0, after[1:])
    return scores


def train_field(runs: list[list[str]], labels: np.ndarray, rounds: int = 80, rate: float = 0.3, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that make ``labels`` (one per word of all runs) likely, by gradient ascent."""
    ids: dict[str, int] = {}
    tokens = np.array([ids.setdefault(w, len(ids)) for run in runs for w in run])
    slots = np.array([_slots(w) for w in ids])
    first = np.zeros(len(tokens), bool)
    first[np.cumsum([0, *map(len, runs)])[:-1]] = True
    inner = ~first[1:]
    y = labels.astype(float)
    weights, moves = np.zeros(SLOTS), np.array([[0.0, -2.0], [0.0, 0.0]])
    weights[0] = -3  # a word of which nothing is known is most likely clean
    seen, moves_seen = np.full(SLOTS, 1e-8), np.full((2, 2), 1e-8)
    before = np.where(first, 0, np.append(0, y[:-1]))
    actual = np.array([[((before == i) & (y == j)).sum() for j in (0, 1)] for i in (0, 1)])
    one = np.ones(len(y))
    for _ in range(rounds):
        by_word = weights[slots]
        scores = _neighbours(*(by_word[:, part].sum(1)[tokens] for part in (_OWN, _BEFORE, _AFTER)), first)
        upto, after = forward_backward(scores, first, moves)
        error = y - upto * after / (1 + upto * after)
        shares = np.zeros((len(ids), slots.shape[1]))
        shares[:, _OWN] = np.bincount(tokens, error, len(ids))[:, None]
        shares[:, _BEFORE] = np.bincount(tokens[:-1], error[1:] * inner, len(ids))[:, None]
        shares[:, _AFTER] = np.bincount(tokens[1:], error[:-1] * inner, len(ids))[:, None]
        gradient = np.bincount(slots.ravel(), shares.ravel(), SLOTS) - decay * len(tokens) * weights
        seen += gradient**2
        weights += rate * gradient / np.sqrt(seen)
        left = one, np.where(first, 0, np.append(0, upto[:-1]))
        right = one, np.exp(np.clip(scores, -30, 30)) * after
        pairs = np.array([[left[i] * right[j] * np.exp(moves[i, j]) for j in (0, 1)] for i in (0, 1)])
        change = actual - (pairs / pairs.sum((0, 1))).sum(2)
        moves_seen += change**2
        moves = moves + 0.1 * change / np.sqrt(moves_seen)
    return weights, moves


# Learning from labelled documents -------------------------------------------------

def _sample(documents: DataFrame, labels: DataFrame, texts_per_label: int) -> DataFrame:
    """About ``texts_per_label`` different texts of each label as a stored table (text, toxic).

    Labels are matched with hashes of the texts, and these decide.  Only the
    chosen texts themselves are moved.
    """
    hashed = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    told = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = save(hashed.select("doc_id", "hash").join(told, "doc_id").groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")), "labelled-hashes")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, texts_per_label / sizes.get(1, 1))).otherwise(min(1.0, texts_per_label / sizes.get(0, 1)))
    chosen = texts.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    return save(hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).select("text", "toxic").distinct(), "labelled-texts")


def _telling_terms(sample: DataFrame) -> set[str]:
    """Words and stems found in at least three toxic texts and much more often there than in clean ones."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}

        def told() -> Iterator[pa.RecordBatch]:
            for toxic, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                    ["term", "toxic", "texts"])
                found.clear()

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                counts[toxic].update({t for w in set(WORD.findall(text.as_py().lower())) for t in _terms(w)})
                if sum(map(len, counts.values())) > KNOWN_WORDS:
                    yield from told()
        yield from told()

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return set()
    counted = sample.mapInArrow(terms, "term string, toxic int, texts long").groupBy("term").agg(
        F.sum(F.col("texts") * F.col("toxic")).alias("bad"), F.sum(F.col("texts") * (1 - F.col("toxic"))).alias("clean"))
    rate = lambda n, total: (n + 2) / (total + 4)
    told = counted.where("bad >= 3").where(rate(F.col("bad"), sizes[1]) >= 8 * rate(F.col("clean"), sizes[0]))
    return {r.term for r in told.select("term").collect()}


def _runs(sample: DataFrame, telling: set[str]) -> DataFrame:
    """Runs of words with one label per word, and their kind: toxic, clean with a telling word's stem, or plain."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = WORD.findall(text.as_py().lower())
                told = np.array([any(t in telling for t in _terms(w)) for w in words], np.uint8)
                for k in range(0, len(words), RUN_WORDS):
                    part = told[k : k + RUN_WORDS]
                    kind = 2 - toxic if part.any() else 0
                    # What a toxic document says around its toxic words may be taken for either, so only runs with some are used.
                    if kind or not toxic:
                        found.append((" ".join(words[k : k + RUN_WORDS]), (part * toxic).tobytes(), kind))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("words", "labels", "kind"), r)) for r in found],
                pa.schema({"words": pa.string(), "labels": pa.binary(), "kind": pa.int32()}))

    return sample.mapInArrow(cut, "words string, labels binary, kind int")


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the first feature is constant and carries no penalty."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1e-6, *[penalty] * (features.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        spread = (features * (chance * (1 - chance) + 1e-9)[:, None]).T @ features + ridge
        weights += np.linalg.solve(spread, features.T @ (labels - chance) - ridge @ weights)
    return weights


def fit(documents: DataFrame, labels: DataFrame, texts_per_label: int = 3000, runs_per_kind: int = 3000) -> Model:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); rows without text or label teach nothing.

    About ``texts_per_label`` texts of each label are used.  The field learns
    from at most ``runs_per_kind`` runs of 32 words of each kind, taken from four
    fifths of them in the order of a hash.  The other fifth sets how a text's
    score follows from its words.  Without both labels every text scores 0.
    """
    sample = _sample(documents, labels, texts_per_label)
    telling = _telling_terms(sample)
    aside = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 4
    runs = save(_runs(sample.where(~aside), telling), "word-runs")
    rows = [r for kind in (0, 1, 2) for r in runs.where(F.col("kind") == kind).orderBy(
        F.xxhash64("words"), "words", "labels").limit(runs_per_kind).collect()]
    if not any(r.kind == 1 for r in rows):
        return Model(np.zeros(SLOTS, np.float32), np.zeros((2, 2)), np.array([-30.0, 0, 0, 0, 0]))
    weights, moves = train_field([r.words.split(" ") for r in rows], np.frombuffer(b"".join(bytes(r.labels) for r in rows), np.uint8))
    model = Model(weights.astype(np.float32), moves, np.zeros(5))
    summed = _apply(sample.where(aside), ["toxic"], model, "toxic int").select("toxic", "summary").collect()
    features = np.array([r.summary for r in summed]).reshape(-1, 5)
    return model._replace(summary=_logistic(features, np.array([r.toxic for r in summed], float)))


# Scoring ---------------------------------------------------------------------------

class _WordScores(dict):
    """The place of each word's weights in three arrays; unknown words are added when looked up."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.parts = weights.tolist(), (array("d"), array("d"), array("d"))

    def __missing__(self, word: str) -> int:
        found = [self.weights[slot] for slot in _slots(word)]
        for values, part in zip(self.parts, (_OWN, _BEFORE, _AFTER)):
            values.append(sum(found[part]))
        self[word] = len(self)
        return len(self) - 1


def _word_chances(tokens: list[np.ndarray], known: _WordScores, model: Model) -> np.ndarray:
    """Chance of each word of consecutive texts to be toxic."""
    sizes = [len(t) for t in tokens]
    words = np.concatenate(tokens)
    if not len(words):
        return np.empty(0)
    first = np.zeros(len(words), bool)
    starts = np.cumsum([0, *sizes])[:-1]
    first[starts[np.array(sizes) > 0]] = True
    own, before, after = (np.array(part)[words] for part in known.parts)
    upto, later = forward_backward(_neighbours(own, before, after, first), first, model.moves)
    return 1 - 1 / (1 + upto * later)


def _summary(words: np.ndarray, chances: np.ndarray) -> list[float]:
    """What a text's score rests on: toxic words expected, their share, the most toxic word, and different toxic words expected.

    Words that are hardly toxic don't count, however many a long text has.
    """
    order = np.flatnonzero(chances > 0.05)
    order = order[np.argsort(-chances[order], kind="stable")]
    different = float(chances[order[np.unique(words[order], return_index=True)[1]]].sum())
    total = float(chances[order].sum())
    return [1.0, float(np.log(total + 0.01)), float(np.log(total / max(len(chances), 20) + 1e-4)), float(chances.max(initial=0)),
            float(np.log(different + 0.01))]


def _spans(text: str, chances: np.ndarray, least: float = 0.5) -> list[dict[str, int]]:
    """Places of runs of words that are each more likely toxic than not, in characters."""
    found: list[dict[str, int]] = []
    joined = False
    for match, toxic in zip(WORD.finditer(text), chances >= least):
        if toxic and joined:
            found[-1]["stop"] = match.end()
        elif toxic:
            found.append({"begin": match.start(), "stop": match.end()})
        joined = toxic
    return found


def _apply(texts: DataFrame, kept: list[str], model: Model, schema: str) -> DataFrame:
    """Columns ``kept`` of every row, its text's summary and toxic spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model.weights)
        spans = pa.list_(pa.struct({"begin": pa.int32(), "stop": pa.int32()}))
        for batch in batches:
            row, column = 0, batch.column("text")
            while row < batch.num_rows:
                start, tokens, size = row, [], 0
                while row < batch.num_rows and size < BLOCK_WORDS:
                    text = column[row].as_py() or ""
                    # Lower case word by word, so that places in the text stay as they are.
                    tokens.append(np.fromiter((known[m[0].lower()] for m in WORD.finditer(text)), np.int32)
                                  if len(text) > 1_000_000 else np.fromiter(map(known.__getitem__, map(str.lower, WORD.findall(text))), np.int32))
                    size, row = size + len(tokens[-1]), row + 1
                chances = np.split(_word_chances(tokens, known, model), np.cumsum([len(t) for t in tokens])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, row - start) for c in kept),
                     pa.array([_summary(t, c) for t, c in zip(tokens, chances)], pa.list_(pa.float64())),
                     pa.array([_spans(column[start + k].as_py(), c) if c.max(initial=0) >= 0.5 else [] for k, c in enumerate(chances)], spans)],
                    [*kept, "summary", "spans"])
                if len(known) > KNOWN_WORDS:
                    known = _WordScores(model.weights)

    return texts.select(*kept, "text").mapInArrow(
        run, f"{schema}{', ' if schema else ''}summary array<double>, spans array<struct<begin: int, stop: int>>")


def predict(texts: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``least`` on) and ``spans`` to every row of ``texts``.

    ``spans`` are the toxic places as (begin, stop) in characters.  Columns of
    ``texts`` under these names, and the text itself, are left out.
    """
    kept = [c for c in texts.columns if c not in ("text", "score", "predicted", "spans", "summary")]
    schema = ", ".join(f"`{n}` {t}" for n, t in texts.dtypes if n in kept)
    found = _apply(texts, kept, model, schema)
    total = sum((F.col("summary")[k] * float(w) for k, w in enumerate(model.summary)), F.lit(0.0))
    score = 1 / (1 + F.exp(-total))
    return found.select(*[F.col(f"`{c}`") for c in kept], score.alias("score"), (score >= least).cast("int").alias("predicted"), "spans")
