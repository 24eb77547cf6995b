"""Spelling variants, target-like draws and toxic spans on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from pleito.llm import resampling, spelling_variants, toxic_spans
from tests.llm.test_text_operators import documents, prose

LOWER = {k: k + 32 for k in range(65, 91)}


def odd_texts() -> list[tuple[int | None, str | None]]:
    rows = [(k, " ".join(prose(k % 40, 30 + k) + ["Ünder", "ÀÉÎõ", "naïve-co-operation"])) for k in range(60)]
    return [*rows, (60, None), (61, ""), (62, " ! "), (None, "one two three four"), (3, rows[3][1]), (63, "x" * 400 + " " + "y" * 70), (64, "ab cd")]


# Spelling variants --------------------------------------------------------------------

def apart_by_one(a: str, b: str) -> bool:
    inserted = lambda short, long: any(long[:k] + long[k + 1 :] == short for k in range(len(long)))
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return abs(len(a) - len(b)) == 1 and inserted(*sorted((a, b), key=len))


def test_spelling_groups_equal_all_pairs_of_words(spark):
    source = random.Random(5)
    words = ["".join(source.choice("entaé") for _ in range(source.randint(6, 8))) for _ in range(150)]
    words += [w[:k] + source.choice(["", "x", w[k] + "e"]) + w[k + 1 :] for w in words for k in (1, 5)]
    rows = [(k, " ".join(source.choices(words, range(len(words), 0, -1), k=300)) + " Ärgerlich ÄRGERLICH") for k in range(30)]
    rows += [(40, None), (41, ""), (0, rows[0][1]), (None, "entente cordiale")]
    counts: Counter[str] = Counter()
    for name, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            chance = zlib.crc32(f"{'' if name is None else name}:{run}".encode())
            at = chance % len(run)
            counts[run if chance % 199 else run[:at] + run[at + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {a: [b for b in counts if apart_by_one(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b), default=None) for a, bs in near.items()}
    form = {a: b if b and counts[b] >= 5 * counts[a] else None for a, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling_variants.spelling_groups(documents(spark, rows)).collect()
    expected = [(w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts]
    assert sum(map(bool, form.values())) > 10
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == sorted(expected)


def test_words_dealt_to_many_tasks_are_all_compared(spark):
    words = sorted({"".join(random.Random(k).choices("entairo", k=6)) for k in range(900)})
    table = spark.createDataFrame([(w, k % 7 + 1) for k, w in enumerate(words)], "word string, n long")
    near = {a: sum(apart_by_one(a, b) for b in words) for a in words}
    found = {r.word: r.n_near for r in spelling_variants.nearest_words(table, words_per_task=40).collect()}
    assert found == {w: n for w, n in near.items() if n}


def test_words_of_equal_letters_are_seldom_compared_letter_by_letter(monkeypatch):
    source = random.Random(3)
    words = {"".join(source.sample("entairos", 8)) for _ in range(400)}
    words |= {"", "e", "en", "ne", "entente", "ententes", "enteñte", "ente\u01f1te", "e" * 20, "e" * 21, "e" * 10 + "n" + "e" * 10}
    words = sorted(words | {w[:k] + x + w[k + 1 :] for w in list(words)[:40] for k in (0, 4, 7) for x in ("", "z")})
    compared = []
    exact = spelling_variants.one_edit
    monkeypatch.setattr(spelling_variants, "one_edit", lambda a, b: compared.append(a) or exact(a, b))
    found = {(words[a], words[b]) for a, b in spelling_variants.near_pairs(words, words)}
    assert found == {(a, b) for a in words for b in words if apart_by_one(a, b)}
    assert len(compared) < 2 * (len(found) + len(words))


# Target-like draws ----------------------------------------------------------------------

def buckets(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_plain_python(spark, monkeypatch):
    rows = [r for r in odd_texts() if r[0] is not None]
    target = [" ".join(prose(7, 50)), None, "", " ".join(prose(9, 20))]
    all_, wanted = Counter(b for _, t in rows for b in buckets(t)[1]), Counter(b for t in target for b in buckets(t)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_.total() + 10_000) / ((all_[b] + 1) * (wanted.total() + 10_000))))
    scored = []
    for name, text in rows:
        n, found = buckets(text)
        weight = sum(map(gain, found))
        noise = (int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), n))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = able[: 20 * len(able) // 100]
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(documents(spark, rows), bench, percent=20).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r.n_words) for r in found) == sorted(scored)
    ranked = sorted((r["rank"], r.score, r.doc_id) for r in found if r["rank"])
    assert ranked == [(k + 1, r[3], r[0]) for k, r in enumerate(drawn)]
    kept = resampling.draw(documents(spark, rows), bench, percent=20)
    assert kept.columns == ["doc_id", "text", "version", "root"] and {r.doc_id for r in kept.collect()} == {r[0] for r in drawn}


def test_texts_longer_than_a_table_keep_all_their_n_grams(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 50)
    monkeypatch.setattr(resampling, "_PIECE_BYTES", 100)
    texts = [t for _, t in odd_texts()] + [" ".join(prose(70, 900))]
    found: list[Counter[int]] = [Counter() for _ in texts]
    for table in resampling.tables(texts):
        for row, slot in zip(table.row, table.slot):
            found[row][int(table.bucket[slot])] += 1
        assert table.count.sum() == len(table.row)
    assert found == [Counter(buckets(t)[1]) for t in texts]


def test_keys_are_xxhash64():
    text = bytes(random.Random(1).randrange(256) for _ in range(500))
    begin = np.arange(400)
    stop = begin + begin % 60
    lanes = np.ndarray(len(text) + 1, np.uint64, text + bytes(8), strides=(1,))
    assert resampling.keys(text, lanes, begin, stop).tolist() == [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(begin, stop)]


# Toxic spans ---------------------------------------------------------------------------------

def test_chances_equal_the_sum_over_all_labellings():
    source = np.random.default_rng(3)
    scores, moves = source.normal(0, 2, 9), source.normal(0, 1, (2, 2))
    first = np.isin(np.arange(9), [0, 4, 5])
    total, toxic = 0.0, np.zeros(9)
    for labels in np.ndindex(*[2] * 9):
        before = [0 if new else labels[k - 1] for k, new in enumerate(first)]
        weight = math.exp(sum(s * y + moves[b, y] for s, y, b in zip(scores, labels, before)))
        total += weight
        toxic += weight * np.array(labels)
    upto, after = toxic_spans.forward_backward(scores, first, moves)
    assert np.allclose(upto * after / (1 + upto * after), toxic / total)


def abuse(k: int) -> str:
    """Invented prose; every third text holds made-up words of abuse on one of two stems."""
    words = prose(k, 80)
    for at in (20, 21, 50) if k % 3 == 0 else ():
        words[at] = random.Random(k + at).choice(["zorrk", "quaxx"]) + "abcdefgh"[(k + at) % 8]
    return " ".join(words)


def test_toxic_texts_and_places_are_found_in_texts_not_learned_from(spark):
    rows = [(k, abuse(k)) for k in range(450)]
    data = documents(spark, [*rows, (900, None), (901, ""), (902, "?!"), (903, "word " * 30_000), (0, rows[0][1])])
    labels = spark.createDataFrame([(k, int(k % 3 == 0), 1) for k in range(450)] + [(901, 0, 1), (902, None, 1)], "doc_id long, toxic int, root int")
    model = toxic_spans.fit(data.where("doc_id < 300"), labels)
    found = toxic_spans.predict(data, model)
    assert found.columns == ["doc_id", "version", "root", "score", "predicted", "spans"]
    found = found.collect()
    assert len(found) == 455 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if 300 <= r.doc_id < 450]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.97 * len(held)
    assert not any(r.predicted for r in found if r.doc_id >= 900)
    marked = [rows[r.doc_id][1][s.begin : s.stop] for r in held for s in r.spans]
    assert sum(bool(re.match("(zorrk|quaxx)", m)) for m in marked) >= 0.9 * len(marked) and len(marked) >= 80


@pytest.mark.parametrize("run", [
    spelling_variants.spelling_groups, lambda d: resampling.resample(d, d), lambda d: resampling.draw(d, d),
    lambda d: toxic_spans.predict(d, toxic_spans.fit(d, d.selectExpr("doc_id", "version as toxic"))),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, [])).count() == 0
