"""Filter documents by noisy rules that vote, weighted by accuracies learned without labels.

Each rule votes good, bad or abstains.  Expectation-maximisation over how often
the votes occur together estimates how far to trust every rule; the posterior
probability of good quality replaces the demand that all rules pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import only, save, with_exact_id

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"

#: (ratio, good up to, bad from): in between, the rule abstains.
VOTES = [
    ("symbols_per_word", 0.02, 0.10),
    ("other_share", 0.08, 0.12),
    ("capitals_share", 0.10, 0.25),
    ("repeat_share", 0.10, 0.25),
    ("dup_line_share", 0.05, 0.30),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in 3-word windows found at least twice in ``words``.

    Windows are numbered hash first, place last, so that sorting brings equal
    ones together; no window is compared with all others.
    """
    n = F.size(words).cast("long")
    group = lambda x: F.call_function("div", x, n)
    numbered = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: group(F.shiftrightunsigned(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 1)) * n + i)

    def repeated(order: Column) -> Column:
        # Most neighbours are far apart, which spares the divisions.
        same = lambda low, high: F.coalesce((high - low < n) & (group(low) == group(high)), F.lit(False))
        found = F.filter(order, lambda x, i: same(x, F.get(order, i + 1)) | same(F.get(order, i - 1), x))
        return F.sort_array(F.transform(found, lambda x: x % n))

    def covered(places: Column) -> Column:
        # Each place covers three words, less what the next one covers again.
        step = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))).cast("long"))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(n < 4, F.lit(0).cast("long")).otherwise(
        _let(_let(F.sort_array(numbered), repeated), covered))


def measure(documents: DataFrame) -> DataFrame:
    """Counts over every whole text of ``documents`` (doc_id, text).

    n_words; word_chars, their code points; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in 3-word windows that occur twice or more;
    n_lines; n_capitals, upper-case letters; n_others, characters of words
    that are no letters.  All are 0 for a null text
    (n_lines: 1).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    counted = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    repeated_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
    return documents.select(
        "doc_id", counted.alias("_words"), only(r"#*$%&|<>").alias("n_symbols"), repeated_lines.alias("n_dup_lines"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"), only(r"\p{Lu}").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", "")).cast("long").alias("n_others"),
    ).select("doc_id", "_words.*", "n_symbols", "n_dup_lines", "n_lines", "n_capitals", "n_others")


def _ratios(measured: DataFrame) -> dict[str, Column]:
    """What the rules look at; documents without words have all of it at 0."""
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbols_per_word": part("n_symbols", "n_words"),
        "other_share": part("n_others", "word_chars"),
        "capitals_share": part("n_capitals", "word_chars"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
    }


def _votes(measured: DataFrame) -> DataFrame:
    """Add ``vote_k`` for each rule: 1 good, -1 bad, 0 abstains."""
    ratios = _ratios(measured)
    return measured.withColumns({
        f"vote_{k}": F.when(ratios[name] <= good, 1).when(ratios[name] >= bad, -1).otherwise(0)
        for k, (name, good, bad) in enumerate(VOTES)})


def _posterior(prior: float, rates: list[tuple[float, float]]) -> Column:
    """Probability of good quality; rates: chance of a good vote from a good and from a bad document."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for k, (good, bad) in enumerate(rates):
        odds = odds + F.when(F.col(f"vote_{k}") == 1, math.log(good / bad)).when(
            F.col(f"vote_{k}") == -1, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_votes(voted: DataFrame, rounds: int = 200, tolerance: float = 1e-3) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents and each rule's rates, by expectation-maximisation.

    Works on the counts of vote patterns, of which there are at most 3 to the
    power of the number of rules, however many documents there are.  A weak
    prior (as of 20 documents judged rightly nine times in ten) keeps rates
    off 0 and 1 and "good" from changing places with "bad".
    """
    names = [f"vote_{k}" for k in range(len(VOTES))]
    patterns = save(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    prior, rates = 0.8, [(0.98, 0.5)] * len(names)
    for _ in range(rounds):
        good = _posterior(prior, rates)
        sums = patterns.select("n", (F.col("n") * good).alias("good"), *names).agg(
            F.sum("n").alias("n"), F.sum("good").alias("good"),
            *[F.sum(F.when(F.col(v) == 1, F.col("good"))).alias(f"yes_good_{v}") for v in names],
            *[F.sum(F.when(F.col(v) == 1, F.col("n") - F.col("good"))).alias(f"yes_bad_{v}") for v in names],
            *[F.sum(F.when(F.col(v) != 0, F.col("good"))).alias(f"good_{v}") for v in names],
            *[F.sum(F.when(F.col(v) != 0, F.col("n") - F.col("good"))).alias(f"bad_{v}") for v in names]).first()
        if not sums.n:
            break
        was = [prior, *(x for pair in rates for x in pair)]
        prior = (sums.good + 16) / (sums.n + 20)
        rates = [(((sums[f"yes_good_{v}"] or 0) + 18) / ((sums[f"good_{v}"] or 0) + 20),
                  ((sums[f"yes_bad_{v}"] or 0) + 6) / ((sums[f"bad_{v}"] or 0) + 20)) for v in names]
        if max(abs(a - b) for a, b in zip(was, [prior, *(x for pair in rates for x in pair)])) < tolerance:
            break
    return prior, rates


def judge(documents: DataFrame, threshold: float = 0.5, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts, verdict and quality probability of every row of ``documents`` (doc_id, text).

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of them in repeated 3-word windows; a null
    or empty text fails.  The others are ``kept`` if their ``quality`` reaches
    ``threshold``.  Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    measured = save(measure(documents), "measures")
    voted = _votes(measured)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    quality = _posterior(*learn_votes(voted))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= threshold)).alias("kept"), quality.alias("quality"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""
    return only(documents, judge(with_exact_id(documents)).where("kept"))
