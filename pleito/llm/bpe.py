"""Encode texts to token ids by byte-pair merges, and decode them again.

A word is merged with a segment tree over the ranks of its neighbouring pairs:
the root names the leftmost pair of the lowest rank, and each merge changes three
leaves, so long words take n log n steps.  Short words are merged many at a time,
each with its own tree in the rows of one numpy array.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct pieces whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 120_000

#: Characters of text whose words are merged together and handed back to Spark at once.
BATCH_CHARS = 1 << 19

#: Letters up to which words are merged many at a time.
SHORT = 64

_NEVER = 1 << 60

#: Marks a special token among pieces; white space, so no other piece can start with it.
_SPECIAL = " "


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones stand for themselves, others follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals, until no pair has a rank.

    ``ranks`` maps a pair to (rank, merged symbol).
    """
    n = len(symbols)
    if n < 2:
        return symbols
    never = _NEVER
    leaves = 1 << (n - 2).bit_length()
    tree = [never] * (2 * leaves)

    def leaf(left: int, right: int) -> int:
        found = ranks.get((symbols[left], symbols[right]))
        return found[0] * n + left if found else never  # the rank decides, then the place

    for i in range(n - 1):
        tree[leaves + i] = leaf(i, i + 1)
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            a, b = tree[node], tree[node ^ 1]
            node >>= 1
            low = a if a < b else b
            if tree[node] == low:
                return
            tree[node] = low

    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != never:
        i = tree[1] % n
        j = after[i]
        symbols[i] = ranks[symbols[i], symbols[j]][1]
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            put(j, never)
            put(i, leaf(i, k))
        else:
            put(i, never)
        if before[i] >= 0:
            put(before[i], leaf(before[i], i))
    i, merged = 0, []
    while i < n:
        merged.append(symbols[i])
        i = after[i]
    return merged


class PairRanks:
    """Ranks and results of merges for whole arrays of pairs."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]]):
        found = sorted((a << 32 | b, *result) for (a, b), result in ranks.items())
        self.pairs, self.rank, self.merged = np.array([*found, (_NEVER, _NEVER, -1)], np.int64).T.copy()

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in ``rank`` and ``merged``; the last row stands for no merge."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), at, len(self.pairs) - 1)


def merge_rows(symbols: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """What ``merge_pairs`` does, for every row of ``symbols`` (-1 pads a row's end and marks what merged away)."""
    rows, n = symbols.shape
    leaves = 1 << max(1, (n - 1).bit_length())
    # The column after the last stands for "no neighbour".
    symbols = np.concatenate([symbols, np.full((rows, 1), -1, np.int64)], axis=1)
    after, before = np.tile(np.arange(1, n + 2), (rows, 1)), np.tile(np.arange(-1, n), (rows, 1))
    tree = np.full((rows, 2 * leaves), _NEVER, np.int64)

    def leaf(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = ranks.rank[ranks.find(symbols[row, left], symbols[row, right])]
        return np.where(rank < _NEVER, rank * n + left, _NEVER)

    def put(row: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
        node = leaves + place
        tree[row, node] = value
        while node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    for i in range(n - 1):
        every = np.arange(rows)
        tree[:, leaves + i] = leaf(every, np.full(rows, i), np.full(rows, i + 1))
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    row = np.arange(rows)
    while len(row := row[tree[row, 1] < _NEVER]):
        i = tree[row, 1] % n
        j = after[row, i]
        k = after[row, j]
        symbols[row, i] = ranks.merged[ranks.find(symbols[row, i], symbols[row, j])]
        symbols[row, j] = -1
        after[row, i], before[row, k] = k, i
        put(row, j, _NEVER)
        put(row, i, leaf(row, i, k))
        h = before[row, i]
        inner = np.flatnonzero(h >= 0)
        if len(inner):
            put(row[inner], h[inner], leaf(row[inner], h[inner], i[inner]))
    return symbols[:, :n]


class WordTokenizer:
    """A lower-casing byte-pair vocabulary with word ends, from its JSON description."""

    def __init__(self, description: str):
        given = json.loads(description)
        model = given["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.pair_ranks = PairRanks(self.ranks)
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.splitter = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = _byte_letters()
        self.letters = [self.ids[x] for x in letters]
        self.last_letters = [self.ids[x + model["end_of_word_suffix"]] for x in letters]
        self.pieces: dict[str, tuple[bytes, str]] = {}

    def _keep(self, piece: str, ids: list[int]) -> None:
        self.pieces[piece] = array("i", ids).tobytes(), self.decode(ids)

    def _learn(self, pieces: set[str]) -> None:
        """Merge the letters of ``pieces``, those of like length together."""
        if len(self.pieces) + len(pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        groups: dict[int, list[tuple[str, list[int]]]] = {}
        for piece in pieces.difference(self.pieces):
            data = piece.encode()
            symbols = [self.letters[b] for b in data[:-1]]
            symbols.append(self.last_letters[data[-1]])
            if len(symbols) > SHORT:
                self._keep(piece, merge_pairs(symbols, self.ranks))
            else:
                groups.setdefault(max(2, len(symbols) + len(symbols) % 2), []).append((piece, symbols))
        for size, members in groups.items():
            for k in range(0, len(members), 5_000):
                part = members[k : k + 5_000]
                table = np.array([symbols + [-1] * (size - len(symbols)) for _, symbols in part], np.int64)
                merged = merge_rows(table, self.pair_ranks)
                kept = merged >= 0
                flat, start = merged[kept].tolist(), 0
                for (piece, _), end in zip(part, np.cumsum(kept.sum(1)).tolist()):
                    self._keep(piece, flat[start:end])
                    start = end

    def _split(self, text: str) -> list[str]:
        """Pieces of ``text`` that no merge crosses; special tokens stand alone, as written."""
        # Lower case letter by letter: no special form of sigma at word ends.
        plain = lambda part: unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if not self.specials or "<" not in text:
            return self.splitter.findall(plain(text))
        parts = self.specials.split(text)
        return [piece for k, part in enumerate(parts) for piece in (
            [_SPECIAL + part] if k % 2 else self.splitter.findall(plain(part)))]

    def encode_batch(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (32-bit) and decoded text of each text."""
        split = [self._split(text) for text in texts]
        self._learn(set().union(*split))
        for content, i in self.special.items():
            self._keep(_SPECIAL + content, [i])
        encoded = []
        for pieces in split:
            found = [self.pieces[x] for x in pieces]
            encoded.append((b"".join([ids for ids, _ in found]), " ".join([text for _, text in found])))
        return encoded

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_batch([text])[0][0]).tolist()

    def decode(self, ids: list[int]) -> str:
        """Tokens with a space between them, word ends and byte letters as the vocabulary writes them."""
        return " ".join([self.tokens[i] for i in ids])


@functools.lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON description at ``path``; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Ids of every whole text of ``documents`` (doc_id, text), and what they decode to.

    Returns doc_id, ids (array<int>), decoded (string); both are empty for a
    null or empty text.  One result row per row, in any order; no shuffle.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)

        def out(keys: pa.Array, ids: list[bytes], decoded: list[str]) -> pa.RecordBatch:
            places = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = np.frombuffer(b"".join(ids), np.int32)
            return pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(pa.array(places), pa.array(values)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"])

        for batch in batches:
            texts = batch.column("text")
            ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(False), dtype=np.int64)
            start = 0
            while start < len(texts):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_CHARS, "right")))
                found = tokenizer.encode_batch([t or "" for t in texts.slice(start, stop - start).to_pylist()])
                yield out(batch.column("doc_id").slice(start, stop - start), [x for x, _ in found], [x for _, x in found])
                start = stop

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, one space between) and of the decoded text."""
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
