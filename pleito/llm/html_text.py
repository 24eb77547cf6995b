"""Extract the main text of web pages with a recurrent network that labels their blocks.

A page is read as the sequence of its text blocks.  Each is described by the
tags and class names above it, its words and a few ratios; a bidirectional
long short-term memory then judges every block in the light of the whole page.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pleito.llm import words
from pleito.llm.sample_pages import sample_page

#: Slots into which names of tags and classes, and words, are hashed.
PATH_SLOTS = 512
WORD_SLOTS = 64
RATIOS = 5

#: Units of the network in each direction.
UNITS = 12

#: Blocks that are labelled together; a longer page is labelled alone.
BLOCKS_AT_ONCE = 20_000

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr br".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_NO_TEXT = {"script", "style", "template", "noscript", "textarea", "select", "iframe", "svg", "object"}
_NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text between two block-level tags, with the names above it and its characters inside links."""

    path: tuple[str, ...]
    text: str
    linked: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(tuple(name for _, names in self.open for name in names.split()), text, self.linked))
        self.parts, self.linked = [], 0

    def _close(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.silent -= tag in _NO_TEXT
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in _EMPTY:
            return
        # A paragraph, list item or cell ends where the next block begins.
        if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in ("li", "dt", "dd", "td", "th", "tr", "option")):
            self._close(len(self.open) - 1)
        about = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append((tag, " ".join([f"<{tag}>", *_NAME.findall(about.lower())])))
        self.silent += tag in _NO_TEXT

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        self.links = 0
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._close(place)
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str | None) -> list[Block]:
    """All text blocks of a page in order; white space within one is a single space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


@functools.lru_cache(maxsize=100_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    """Two slots for every name, and two more for the names nearest to the text."""
    names = [*path, *(f"{name} last" for name in path[-2:])]
    return tuple({zlib.crc32(f"{k}{name}".encode()) % PATH_SLOTS for name in names for k in "ab"})


def _features(page: list[Block]) -> np.ndarray:
    """A row per block: slots of its path, shares of its words' slots, ratios."""
    found = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + RATIOS), np.float32)
    for k, block in enumerate(page):
        found[k, list(_path_slots(block.path))] = 1
    for start, _, block_words in words.word_blocks(pa.array([b.text for b in page], pa.string()), words.ALPHANUMERIC):
        slot = (block_words.hash % np.uint64(WORD_SLOTS)).astype(np.int64)
        np.add.at(found, (start + block_words.row, PATH_SLOTS + slot), 1)
    counted = found[:, PATH_SLOTS : PATH_SLOTS + WORD_SLOTS]
    n = counted.sum(1)
    counted /= np.maximum(n, 1)[:, None]
    size = np.array([len(b.text) for b in page])
    place = np.arange(len(page)) / max(1, len(page) - 1)
    linked = np.array([b.linked for b in page]) / size
    found[:, -RATIOS:] = np.array([np.log1p(n) / 4, np.log1p(size) / 6, np.minimum(linked, 1), place, 1 - place]).T
    return found


class Network(NamedTuple):
    """Weights of both directions (input, state, bias) and of the output."""

    forward: tuple[np.ndarray, np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray, np.ndarray]
    out: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(gates: np.ndarray, state_weights: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after every step of ``gates`` (step, page, 4 * units), and what training needs again."""
    units = len(state_weights)
    h = c = np.zeros((gates.shape[1], units), np.float32)
    states, kept = np.empty((*gates.shape[:2], units), np.float32), []
    for t in range(len(gates)):
        z = gates[t] + h @ state_weights
        ifo, g = _sigmoid(z[:, : 3 * units]), np.tanh(z[:, 3 * units :])
        i, f, o = np.split(ifo, 3, axis=1)
        before, c = c, f * c + i * g
        if keep:
            kept.append((i, f, o, g, before, c, h))
        h = o * np.tanh(c)
        states[t] = h
    return states, kept


def _run_back(change: np.ndarray, state_weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of the state weights."""
    gates = np.empty((*change.shape[:2], 4 * len(state_weights)), np.float32)
    dh = dc = np.zeros(change.shape[1:], np.float32)
    weights = np.zeros_like(state_weights)
    for t in range(len(change) - 1, -1, -1):
        i, f, o, g, before, c, h = kept[t]
        dh = dh + change[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        gates[t] = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        weights += h.T @ gates[t]
        dh, dc = gates[t] @ state_weights.T, dc * f
    return gates, weights


def _turned(lengths: np.ndarray, steps: int) -> np.ndarray:
    """Index that reverses each page's own steps and leaves the padding after them."""
    t = np.arange(steps)[:, None]
    return np.where(t < lengths, lengths - 1 - t, t)


def _scores(network: Network, x: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Log-odds that each block (step, page) is main text."""
    turned, pages = _turned(lengths, len(x)), np.arange(len(lengths))
    w, u, b = network.forward
    ahead, kept = _run(x @ w + b, u, keep)
    w, u, b = network.backward
    back, kept_back = _run((x @ w + b)[turned, pages], u, keep)
    both = np.concatenate([ahead, back[turned, pages]], axis=2)
    return both @ network.out + network.bias, (both, kept, kept_back, turned, pages)


def _gradients(network: Network, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    score, (both, kept, kept_back, turned, pages) = _scores(network, x, lengths, keep=True)
    real = np.arange(len(x))[:, None] < lengths
    error = ((_sigmoid(score) - wanted) * real / real.sum()).astype(np.float32)
    change = error[..., None] * network.out
    flat = x.reshape(-1, x.shape[2]).T
    found = []
    for part, (_, u, _), memory in ((change[..., :UNITS], network.forward, kept),
                                    (change[..., UNITS:][turned, pages], network.backward, kept_back)):
        gates, weights = _run_back(part, u, memory)
        if memory is kept_back:
            gates = gates[turned, pages]
        found += [flat @ gates.reshape(-1, gates.shape[2]), weights, gates.sum((0, 1))]
    return [*found, np.tensordot(error, both, ([0, 1], [0, 1])), error.sum(keepdims=True)[0]]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[-1]), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    return x, lengths


@functools.lru_cache(maxsize=1)
def train(pages: int = 1200, passes: int = 6, rate: float = 0.01, seed: int = 5) -> Network:
    """Learn from ``pages`` invented pages of many layouts, whose blocks are known."""
    random = np.random.default_rng(seed)
    taught = []
    for _ in range(pages):
        html, main = sample_page(random)
        found = blocks(html)
        taught.append((_features(found), np.array([[b.text in main] for b in found], np.float32)))
    size = PATH_SLOTS + WORD_SLOTS + RATIOS
    direction = lambda: [random.normal(0, 0.05, (size, 4 * UNITS)), random.normal(0, 0.2, (UNITS, 4 * UNITS)),
                         np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)]
    weights = [w.astype(np.float32) for w in [*direction(), *direction(), random.normal(0, 0.2, 2 * UNITS), np.zeros(1)]]
    network = lambda: Network(tuple(weights[:3]), tuple(weights[3:6]), weights[6], weights[7])
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(passes):
        order = random.permutation(pages)
        for k in range(0, pages, 24):
            part = sorted((taught[i] for i in order[k : k + 24]), key=lambda p: len(p[0]))
            x, lengths = _padded([p for p, _ in part])
            wanted, _ = _padded([w for _, w in part])
            step += 1
            for i, g in enumerate(_gradients(network(), x, lengths, wanted[..., 0])):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g**2
                weights[i] = weights[i] - (rate * mean[i] / (1 - 0.9**step) / (
                    np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network()


def _label(network: Network, pages: list[list[Block]]) -> list[str]:
    """Main text of each page: its main blocks, a line each."""
    texts = [""] * len(pages)
    order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
    while order:
        # The longest page sets how many fit beside it.
        longest = len(pages[order[-1]])
        part = order[-max(1, BLOCKS_AT_ONCE // longest) :]
        del order[-len(part) :]
        x, lengths = _padded([_features(pages[k]) for k in part])
        score, _ = _scores(network, x, lengths)
        for column, k in enumerate(part):
            texts[k] = "\n".join(b.text for b, s in zip(pages[k], score[:, column]) if s > 0)
    return texts


def extract(pages: DataFrame, network: Network) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  A null or empty page, or one
    without main text, has an empty text.  Repeated rows keep a result row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = _label(network, [blocks(html.as_py()) for html in batch.column("html")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
