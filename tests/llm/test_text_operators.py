"""Corpus operators against brute force on small made-up texts, with nulls, repeats and empty tables."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from pleito.llm import (
    bpe,
    decontaminate,
    jaccard_join,
    language_id,
    license_scan,
    quality_rules,
    sharding,
    url_reputation,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice("abcdefgh") for _ in range(source.randint(2, 7))) for _ in range(n)]


def changed(words: list[str], every: int) -> list[str]:
    return [f"x{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: exact and near copies, short, blank, null and repeated rows."""
    base = [prose(k, 120) for k in range(6)]
    rows = [" ".join(w) for w in base] + [" ".join(changed(base[k], every)) for k in range(3) for every in (15, 25, 40, 70)]
    rows += [" ".join(base[0]).upper(), "a b c", "A B  C", "a b", "", " \n", None, None, " ".join(base[4][:60] + base[5][:60])]
    return [(k * 3 + 1, t) for k, t in enumerate(rows)] + [(1, rows[0]), (None, rows[1])]


def documents(spark, rows):
    # Columns beyond id and text must not get in the way, whatever their names.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, version int, root string")


def shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_all_pairs(spark):
    rows = [r for r in texts() if r[0] is not None]
    sets = [shingles(t) for _, t in rows]
    group = [i for i, _ in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if (x and 100 * len(x & y) >= 75 * len(x | y)) or rows[a] == rows[b]:
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.similar_groups(documents(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def test_near_copies_that_only_form_a_chain_are_one_group(spark):
    words = prose(9, 300)
    rows = [(k, " ".join([f"n{i}" for i in range(k * 12)] + words[k * 12 :])) for k in range(20)]
    assert {r.component_id for r in jaccard_join.similar_groups(documents(spark, rows)).collect()} == {0}


def test_whole_sets_are_compared_only_where_sketches_allow_it(spark, monkeypatch):
    # Made-up pairs of texts that share 80 percent of their words in one piece, too few for a link.
    rows = [(2 * k + side, " ".join(prose(k, 320) + prose(100 + 2 * k + side, 80))) for k in range(10) for side in (0, 1)]
    compared = []

    def save(df, name, write=jaccard_join.save):
        saved = write(df, name)
        if name == "shingles":
            compared.append(saved.count())
        return saved

    monkeypatch.setattr(jaccard_join, "save", save)
    found = jaccard_join.similar_groups(documents(spark, rows)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) == 0


def test_a_large_group_of_near_copies_is_not_compared_in_all_pairs(spark, monkeypatch):
    # Made-up copies of one text, or of another copy, with words replaced, left out or put in.
    source, copies = random.Random(4), [prose(7, 120)]
    while len(copies) < 400:
        words = list(copies[0] if source.random() < 0.8 else source.choice(copies))
        for _ in range(source.randint(0, 9)):
            at = source.randrange(len(words))
            words[at : at + source.randint(0, 1)] = prose(source.randrange(10**6), source.randint(0, 1))
        copies.append(words)
    sets = [shingles(" ".join(words)) for words in copies]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    met = []

    def differences(pairs, sets, run=jaccard_join._differences):
        met.append(pairs.count())
        return run(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_differences", differences)
    found = jaccard_join.similar_groups(documents(spark, [(k, " ".join(words)) for k, words in enumerate(copies)])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert len(set(group)) > 20
    assert sum(met) < 10 * len(copies)


def test_similar_groups_delete_tables_before_sets_are_compared(spark, monkeypatch):
    written, deleted, left = {}, [], []

    def save(df, name, write=jaccard_join.save):
        table = write(df, name)
        written[id(table)] = (name, table)
        return table

    def forget(table, delete=jaccard_join.forget):
        deleted.append(id(table))
        delete(table)

    def compare(mixed, run=jaccard_join._links_between_groups):
        left.append({name for key, (name, _) in written.items() if key not in deleted})
        return run(mixed)

    def beside(*tables, run=jaccard_join._beside_hubs):
        left.append({name for key, (name, _) in written.items() if key not in deleted})
        return run(*tables)

    for name, stand_in in (("save", save), ("forget", forget), ("_links_between_groups", compare), ("_beside_hubs", beside)):
        monkeypatch.setattr(jaccard_join, name, stand_in)
    rows = [(k, " ".join(f"w{k // 2}x{i}" for i in range(40))) for k in range(8)]
    assert sorted(r.component_id for r in jaccard_join.similar_groups(documents(spark, rows)).collect()) == [0, 0, 2, 2, 4, 4, 6, 6]
    assert len(left) == 2 and not set.union(*left) & {"shingle-sets", "index-lists"}


def test_one_of_each_group_keeps_columns_and_texts_without_words(spark):
    kept = jaccard_join.one_of_each_group(documents(spark, texts()))
    assert kept.columns == ["doc_id", "text", "version", "root"]
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(set(found))
    assert {t for _, t in found if not (t or "").strip()} == {"", " \n", None}
    assert sum(" ".join(prose(0, 120)).lower() == (t or "").lower() for _, t in found) == 1


def brute_contamination(text: str | None, items: list[tuple[str, str]], window: int = 13):
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        own = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in own:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_every_window(spark):
    long, short = prose(60, 40), prose(61, 5)
    items = [("b2", " ".join(long)), ("b10", " ".join(short)), ("b3", None), ("b4", ""), ("b5", " ".join(long[:20]))]
    rows = [(1, " ".join(prose(1, 50) + long[5:18] + prose(2, 9))), (2, "-".join(long).upper()), (3, " ".join(long[5:17])),
            (4, " ".join(prose(3, 10) + short + short + prose(4, 400))), (5, None), (6, ""), (1, " ".join(prose(1, 50) + long[5:18] + prose(2, 9)))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.contamination(documents(spark, rows), bench).collect()
    expected = [(i, *brute_contamination(t, items)) for i, t in rows]
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found) == sorted(expected)
    clean = decontaminate.without_contaminated(documents(spark, rows), bench)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, *_, bad in expected if not bad)


def test_quality_counts_equal_plain_python(spark):
    junk = " ".join("$$$ ## buy now" for _ in range(40))
    rows = [*texts(), (900, "one two three\none two three\n\n \nfour" * 9), (901, junk), (902, " ".join(prose(8, 300)))]
    found = quality_rules.judge(documents(spark, rows)).collect()

    def counts(text):
        words = WORDS.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    got = [(r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert sorted(got) == sorted((i or 0, *counts(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in found)
    assert {r.doc_id: r.kept for r in found}[902] and not {r.doc_id: r.kept for r in found}[901]


def test_languages_are_told_apart_on_held_out_texts(spark):
    samples = {"en": "the of and to in that is was for with on be at by this from or have an they which",
               "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch"}
    rows = [(k, " ".join(random.Random(k).choices(samples[lang].split(), k=30)), lang) for k in range(200) for lang in samples]
    data = spark.createDataFrame([*rows, (1000, None, "en"), (1001, "123 !", None)], "doc_id long, text string, lang string")
    model = language_id.fit(data.where("doc_id < 150"))
    found = language_id.predict(data, model).collect()
    held = [r for r in found if 150 <= r.doc_id < 1000]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 1000} == {"und"}


def test_tokens_equal_the_tokenizers_library(spark):
    import os

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    reference.no_padding()
    reference.no_truncation()
    odd = ["Don't STOP <|endoftext|> 12,5 ÀÉß ΟΔΟΣ 漢字", "x" * 3000, "🙂🙂 á", " \t\n", *(t for _, t in texts())]
    found = bpe.tokenize(documents(spark, list(enumerate(odd))), bpe.read_vocabulary()).collect()
    for r in found:
        ids = reference.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert len(found) == len(odd)


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(k, " ".join(prose(k % 40, 5 + k % 90))) for k in range(600)] + [(None, None), (5, ""), (5, "")]
    found = sharding.shard_documents(documents(spark, rows), 6).collect()
    size = {k: [r.size for r in found if r.shard == k] for k in range(6)}
    assert sorted(r.size for r in found) == sorted(len((t or "").encode()) + 8 for _, t in rows)
    assert all(abs(sum(s) - sum(map(sum, size.values())) / 6) <= 3000 for s in size.values())
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(len(size[k]))) for k in range(6))
    assert all(r.text_crc32 == zlib.crc32((dict(rows)[r.doc_id] or "").encode()) for r in found if r.doc_id not in (None, 5))


def test_address_rules_come_before_reputation(spark):
    urls = ["https://a.example.org/es/1", "http://Example.ORG/en/12?x", "http://b.com/de/", "http://b.com/fr/x", "http://z.net/1", None, "no address"]
    rows = [(k, u, "fine words") for k, u in enumerate(urls)] + [(100 + k, f"http://bad.info/{k}", "*** $$$ %%%") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_reputation.judge_pages(pages, pages.html.startswith("*")).collect()}
    assert [(found[k].rule, found[k].verdict) for k in range(5)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow")]
    assert (found[5].host, found[5].path, found[6].host) == ("", "", "")
    assert found[100].verdict == "block" and len(found) == len(rows)


def test_licences_pass_down_from_the_nearest_folder(spark):
    rows = [(1, "a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
            (2, "a/b/c/main.py", "print(1)"), (3, "a/b/COPYING.txt", "GNU General Public License, version 3"), (4, "a/x.py", None),
            (5, "d/x.py", "Licensed under the Apache License, Version 2.0."), (6, "d/y.py", "my licence to drive a car"),
            (7, None, "Released under the MIT License."), (8, "top.py", ""), (2, "a/b/c/main.py", "print(1)")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    got = sorted((r.doc_id, r.license, r.origin, r.licensed_by) for r in found)
    assert got == [(1, "MIT", "notice", "a/LICENSE"), (2, "GPL-3.0", "inherited", "a/b/COPYING.txt"),
                   (2, "GPL-3.0", "inherited", "a/b/COPYING.txt"), (3, "GPL-3.0", "notice", "a/b/COPYING.txt"),
                   (4, "MIT", "inherited", "a/LICENSE"), (5, "Apache-2.0", "notice", "d/x.py"), (6, None, None, None),
                   (7, "MIT", "notice", None), (8, None, None, None)]


def test_whole_licence_texts_and_notices_in_long_lines_are_recognised(spark):
    texts = {name: text for name, text in license_scan.TEMPLATES if len(text) > 600}
    rows = [(k, f"{name}/LICENSE", "Copyright 2020 The Authors\n\n" + text) for k, (name, text) in enumerate(texts.items())]
    notice = "Licensed under the Apache License, Version 2.0."
    story = "The owner gave permission to enter and the software was distributed under conditions of the law. " * 9
    rows += [(100, "x.py", story + notice + " " + story)]
    assert {"GPL-3.0", "LGPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(texts)
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {**dict(enumerate(texts)), 100: "Apache-2.0"}
