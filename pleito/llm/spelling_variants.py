"""Group words with their rarer spelling variants, by a trie over letter counts.

Two words that differ by one inserted, deleted or replaced letter differ by at
most one letter more and one letter less in their counts.  So words are
arranged by how often they hold the letters of each group, one group after the
other.  A search walks this trie depth first and may spend one surplus and one
missing letter on its way; the words that it reaches are compared letter by
letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import save
from pleito.llm.words import mix

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = {k: k + 32 for k in range(65, 91)}

#: Letters counted together at each level of the trie; the last level counts all others.
LETTER_GROUPS = ("e", "n", "t", "a", "i", "r", "o", "s", "h", "l", "cdu")
#: Levels by which words are dealt to tasks.
_DEALT = 6
#: A branch with so few words is not divided further.
_LEAF = 24
#: Different words that a task counts before it passes the counts on.
_COUNTED = 300_000

_group = np.full(256, len(LETTER_GROUPS))
for _k, _letters in enumerate(LETTER_GROUPS):
    _group[[ord(c) for c in _letters]] = _k


# Words ------------------------------------------------------------------------------

def typed(run: str, name: str, one_in: int) -> str:
    """``run`` in lower case, without one letter in about one of ``one_in`` documents.

    The document's ``name`` and the word decide whether a letter goes and
    which, so that all occurrences in a document agree.
    """
    run = run.lower() if run.isascii() else run.translate(_LOWER)
    chance = zlib.crc32(f"{name}:{run}".encode())
    if chance % one_in:
        return run
    at = chance % len(run)
    return run[:at] + run[at + 1 :]


def count_words(documents: DataFrame, one_in: int = 199, least_letters: int = 6, least: int = 5) -> DataFrame:
    """Words of at least ``least_letters`` letters that occur ``least`` times or more in all texts: (word, n).

    One in ``one_in`` words of a document loses a letter (see :func:`typed`).
    Null texts have no words; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                runs = RUN.findall(text) if len(text) < 1_000_000 else (m[0] for m in RUN.finditer(text))
                for run, n in Counter(runs).items():
                    if len(run) >= least_letters:
                        word = typed(run, name, one_in)
                        if len(word) >= least_letters:
                            counts[word] += n
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    found = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    return found.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# The trie ---------------------------------------------------------------------------

def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one word after the other, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.fromiter(map(len, words), np.int64, len(words))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word holds: one row per word."""
    letters, length = _letters(words)
    row = np.repeat(np.arange(len(words)), length)
    levels = len(LETTER_GROUPS) + 1
    at = row * levels + np.where(letters < 256, _group[np.minimum(letters, 255)], levels - 1)
    return np.bincount(at, minlength=len(words) * levels).reshape(-1, levels)


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each word, its first eight letters and, from the end, its last eight; a byte each, the outermost highest."""
    letters, length = _letters(words)
    end = np.cumsum(length)
    first, last = np.zeros((2, len(words)), np.uint64)
    for k in range(8):
        long = np.flatnonzero(length > k)
        first[long] |= (letters[(end - length)[long] + k] & 255).astype(np.uint64) << np.uint64(56 - 8 * k)
        last[long] |= (letters[end[long] - 1 - k] & 255).astype(np.uint64) << np.uint64(56 - 8 * k)
    return length, first, last


def _agreeing(differ: np.ndarray) -> np.ndarray:
    """How many of the highest bytes are zero."""
    alone = differ & ~(differ >> np.uint64(1))  # keeps the highest bit, and no number that a float rounds up to the next
    return (64 - np.frexp(alone.astype(np.float64))[1]) >> 3


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    k = 0
    while k < len(b) and a[k] == b[k]:
        k += 1
    return a[k + 1 :] == b[k + (len(a) == len(b)) :]


def near_pairs(kept: list[str], sought: list[str]) -> Iterator[tuple[int, int]]:
    """Places (in ``sought``, in ``kept``) of all words that are one edit apart."""
    counts, wanted = letter_counts(kept), letter_counts(sought)
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    levels = counts.shape[1]
    length, first_letters, last_letters = _ends(sought)
    ends = list(zip(*_ends(kept)))

    def descend(first: int, end: int, level: int, seekers: np.ndarray, surplus: np.ndarray, missing: np.ndarray) -> Iterator[tuple[int, int]]:
        # A node of the trie is a run of words, in the order of their counts, that agree on all levels above.
        if end - first <= _LEAF or level == levels:
            lengths, firsts, lasts = length[seekers], first_letters[seekers], last_letters[seekers]
            for k in order[first:end].tolist():
                # Around one edit all letters agree; where eight do, there may be more.
                n, start, stop = ends[k]
                before, after = _agreeing(firsts ^ start), _agreeing(lasts ^ stop)
                close = (before + after >= np.maximum(lengths, n) - 1) | (before == 8) | (after == 8)
                yield from ((s, k) for s in seekers[close].tolist() if one_edit(kept[k], sought[s]))
            return
        column = counts[first:end, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), end - first]
        have = wanted[seekers, level]
        for a, b in zip(edges, edges[1:]):
            change = column[a] - have
            more, less = surplus - np.maximum(change, 0), missing - np.maximum(-change, 0)
            on = np.flatnonzero((more >= 0) & (less >= 0))
            if len(on):
                yield from descend(first + a, first + b, level + 1, seekers[on], more[on], less[on])

    budget = np.ones(len(sought), np.int64)
    if kept and sought:
        yield from descend(0, len(kept), 0, np.arange(len(sought)), budget, budget)


# Searching all words ------------------------------------------------------------------

def _deal(words: DataFrame, tasks: int) -> DataFrame:
    """Every word once in its own part of the trie (``home``), and once in each other part that its search may reach."""
    weights = np.uint64(1000003) ** np.arange(1, _DEALT + 1, dtype=np.uint64)
    # What a spent surplus and a spent missing letter change in the sum that names a branch.
    levels = range(_DEALT)
    moves = [(None, None), *((i, None) for i in levels), *((None, j) for j in levels), *((i, j) for i in levels for j in levels if i != j)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())[:, :_DEALT].astype(np.uint64)
            own = counts @ weights
            part = np.empty((len(own), len(moves)), np.int32)
            for k, (more, less) in enumerate(moves):
                name = own if more is None else own + weights[more]
                part[:, k] = mix(name if less is None else name - weights[less]) % np.uint64(tasks)
                if less is not None:  # no word holds less than none of a letter
                    part[:, k] = np.where(counts[:, less] > 0, part[:, k], part[:, 0])
            home = part[:, 0].copy()
            part.sort(axis=1)
            new = np.ones(part.shape, bool)
            new[:, 1:] = part[:, 1:] != part[:, :-1]
            row, column = np.nonzero(new)
            part = part[row, column]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(part == home[row]), batch.column("word").take(pa.array(row)), batch.column("n").take(pa.array(row))],
                ["part", "home", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "part int, home boolean, word string, n long")


def nearest_words(words: DataFrame, words_per_task: int = 20_000) -> DataFrame:
    """For every word with others one edit away: their number ``n_near`` and the commonest, ``near`` with its ``near_n``.

    ``words`` is (word, n) with different words.  Ties go to the first in
    code-point order.  Words are dealt by their first letter counts to as many
    tasks as keep each at about ``words_per_task``; words with equal letter
    counts share a task.
    """
    tasks = -(-words.count() // words_per_task) or 1

    def search(part: pd.DataFrame) -> pd.DataFrame:
        home = part[part["home"]]
        kept, sought = home["word"].tolist(), part["word"].tolist()
        pairs = pd.DataFrame(list(near_pairs(kept, sought)), columns=["a", "b"], dtype=np.int64)
        pairs["near"], pairs["near_n"] = home["word"].to_numpy()[pairs["b"]], home["n"].to_numpy()[pairs["b"]]
        pairs = pairs.sort_values(["a", "near_n", "near"], ascending=[True, False, True])
        found = pairs.groupby("a", as_index=False).agg(n_near=("b", "size"), near=("near", "first"), near_n=("near_n", "first"))
        found["word"] = part["word"].to_numpy()[found["a"]]
        return found[["word", "n_near", "near", "near_n"]]

    found = _deal(words, tasks).groupBy("part").applyInPandas(search, "word string, n_near long, near string, near_n long")
    first = F.struct((-F.col("near_n")).alias("rarity"), "near")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(first).alias("first")).select(
        "word", "n_near", F.col("first.near").alias("near"), (-F.col("first.rarity")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to, as (word, root).

    Every round doubles the steps taken.  As a form is much commoner than its
    variant, chains are short.
    """
    roots = save(forms.toDF("word", "root"), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = step.select("word", "root")
        if not step.where("next is not null").head(1):
            return roots


def spelling_groups(documents: DataFrame, times: int = 5) -> DataFrame:
    """Words of all texts, each with the much commoner word that it is a variant of.

    ``form`` is the commonest word one edit away, if it is at least ``times``
    as common; ``root`` follows forms to the last.  Also: ``n`` occurrences,
    ``n_near`` words one edit away, ``form_n`` occurrences of the form.  An
    empty table gives no words.
    """
    words = save(count_words(documents), "words")
    near = nearest_words(words)
    common = F.col("near_n") >= times * F.col("n")
    found = save(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
