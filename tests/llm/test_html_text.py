"""Main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from pleito.llm import html_text
from pleito.llm.sample_pages import sample_page

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie notice"><p>We use cookies</p></div>
<article><h1>A &amp; B</h1><p>First   line<br>goes <b>on</b>.<p>Second &lt;one&gt;.</p><div class="ad">Buy now</div></article>
<section class="comments"><p>Nice article, thank you!</p></section><footer>&copy; 2024</footer></body></html>"""


@pytest.fixture(scope="module")
def network():
    return html_text.train()


def test_labels_of_unseen_layouts(network):
    source, wrong, total = np.random.default_rng(77), 0, 0
    for _ in range(200):
        html, main = sample_page(source)
        expected = [b.text for b in html_text.blocks(html) if b.text in main]
        found = html_text._label(network, [html_text.blocks(html)])[0].split("\n")
        wrong += len(set(expected) ^ set(found) - {""})
        total += len(expected)
    assert wrong <= 0.01 * total


def test_pages_become_lines_of_main_text(spark, network):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE), (4, "u", "<nav>Home</nav>"), (5, "u", "<article><p>cut &amp")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract(pages, network).collect()
    text = {r.page_id: r.text for r in found}
    assert text[1] == "A & B\nFirst line goes on.\nSecond <one>."
    assert text[2] == text[3] == "" and text[5] == "cut &"
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert html_text.extract(pages.limit(0), network).count() == 0
