"""Identify the language of texts by their character n-grams.

A sparse multinomial logistic regression on TF-IDF weights, trained with
follow-the-regularised-leader under an elastic-net penalty; its confidence is
then calibrated with one temperature on rows kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest n-gram, and slots into which n-grams are hashed.
LONGEST = 3
SLOTS = 1 << 14

#: Characters of a text that are taken at once.
PIECE = 1 << 20


class Model(NamedTuple):
    """What a prediction needs: weight of each slot and language, with the slot's IDF in it."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def _slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of ``text`` in lower case, in pieces of bounded size."""
    for start in range(0, max(len(text), 1), PIECE):
        piece = text[start : start + PIECE + LONGEST - 1].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le"), np.uint32)
        value = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            value = value[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x9E3779B1)
            yield (value ^ (value >> np.uint32(15))) % np.uint32(SLOTS)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots that occur in ``text`` and their share of its n-grams."""
    counts = np.zeros(SLOTS, np.int64)
    for slots in _slots(text):
        counts += np.bincount(slots, minlength=SLOTS)
    found = np.flatnonzero(counts)
    return found, counts[found] / counts.sum()


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of every slot over all rows of ``texts`` (text); only the ``SLOTS`` sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                here = np.zeros(SLOTS, bool)
                for slots in _slots(text.as_py()):
                    here[slots] = True
                seen[:-1] += here
                rows += 1
        seen[-1] = rows
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(seen[slots])], ["slot", "n"])

    sums = texts.where("text is not null").select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SLOTS + 1, np.int64)
    seen[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    passes: int = 3, rate: float = 2.0, l1: float = 0.002, l2: float = 0.01, seed: int = 11,
) -> np.ndarray:
    """Weights (slot, class) after some passes over sparse rows in random order."""
    z, n = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        gap = np.maximum(np.abs(z[slots]) - l1, 0)
        return -np.sign(z[slots]) * gap / ((1 + np.sqrt(n[slots])) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            w = weights(slots)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = n[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(squares) - np.sqrt(n[slots])) / rate * w
            n[slots] = squares
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are most likely."""
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 121), key=loss)) if len(labels) else 1.0


def fit(labelled: DataFrame, rows_per_language: int = 1500) -> Model:
    """Learn from ``labelled`` (text, lang); rows without text or language teach nothing.

    IDF weights come from all rows.  The regression sees about
    ``rows_per_language`` rows of each language, chosen by their text's hash;
    a fifth of these only set the temperature.  Without any labelled row the
    model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Model([], np.zeros((SLOTS, 0)), 1.0)
    languages = sorted(counts)
    idf = inverse_frequencies(labelled)
    share = F.element_at(F.create_map(*[
        F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / counts[lang]))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"), pa.array([s.astype(np.int32).tobytes() for s, _ in found], pa.binary()),
                pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())], ["lang", "slots", "shares"])

    table = sample.mapInArrow(extract, "lang string, slots binary, shares binary").toArrow().sort_by(
        [("slots", "ascending"), ("shares", "ascending"), ("lang", "ascending")])
    rows = []
    for slots, shares in zip(table.column("slots").to_pylist(), table.column("shares").to_pylist()):
        slots = np.frombuffer(slots, np.int32)
        values = np.frombuffer(shares, np.float32) * idf[slots]
        rows.append((slots, values))
    labels = np.searchsorted(languages, table.column("lang").to_pylist())
    aside = np.arange(len(rows)) % 5 == 4
    taught = [row for row, a in zip(rows, aside) if not a]
    weights = _follow_the_leader(taught, labels[~aside], len(languages))
    scores = np.array([v @ weights[s] for (s, v), a in zip(rows, aside) if a]).reshape(-1, len(languages))
    return Model(languages, weights * idf[:, None], _temperature(scores, labels[aside]))


def predict(texts: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``texts``.

    Texts that are null, empty or without a letter are ``und`` at score 0, as
    is every text if the model knows no language.
    """
    kept = [c for c in texts.columns if c not in ("text", "lang_pred", "score")]
    # A row per slot and a column per language, small enough to stay in the processor's cache.
    weights = model.weights.astype(np.float32)

    def score(text: str | None) -> tuple[str, float]:
        if not model.languages or not _has_letter(text):
            return "und", 0.0
        total, n = np.zeros(len(model.languages)), 0
        for slots in _slots(text):
            total += weights[slots].sum(0, dtype=np.float64)
            n += len(slots)
        chances = _softmax(total / n / model.temperature)
        best = int(chances.argmax())
        return model.languages[best], float(chances[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], [*kept, "lang_pred", "score"])

    schema = "".join(f"`{n}` {t}, " for n, t in texts.dtypes if n in kept)
    return texts.select(*kept, "text").mapInArrow(run, f"{schema}lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training: one in four, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
