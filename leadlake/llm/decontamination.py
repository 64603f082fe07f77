"""Find benchmark items, and near copies of them, inside documents.

A window of a document as long as an item is compared with the items of that length in two steps. First by
SimHash: fingerprints at most RADIUS bits apart differ in at most RADIUS / 8 bits in one of their eight
bytes, so a table for each byte gives all items within the radius. Then exactly: the weighted similarity of
the five-word shingles, which is the number they share over the number that either has, repeats counted. A document that
is shorter than an item is one window, compared with all items that it can be similar to.

Only windows that share enough shingles with some item can reach the similarity; the others get no
fingerprint. The items are sent to the tasks in blocks of bounded size, and each document is read where it
lies: nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import unused
from leadlake.llm.words import Prefix, Texts, groups, texts

# Near copies with a similarity of 0.8 differ in 10 bits on average; 24 is over four deviations more.
RADIUS = 24
BLOCK_ITEMS, BLOCK_CHARS = 2_000, 8_000_000
_MATCHES = "array<struct<item_id:{},start:long,length:long,similarity:double>>"


def with_benchmark_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                           item_text: str = "text", shingle: int = 5, similarity: float = 0.8,
                           name: str = "matches") -> DataFrame:
    """The rows of ``docs`` with a column ``name``: the item, first word, length and similarity of each match.

    Words are compared with A to Z lower-cased. Of overlapping matches with one item the most similar, then
    the first, counts. Null or empty texts match nothing, nor do items shorter than a shingle. Items with
    equal text all match. A column that has the name already is replaced.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    count, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    of = _MATCHES.format(items.schema["item_id"].dataType.simpleString())
    parts = [unused(docs, f"matches_{k}") for k in range(blocks)]
    out = docs
    for k, part in enumerate(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        out = out.withColumn(part, _matcher(docs, block, of, shingle, similarity)(text_col))
    return out.withColumn(name, F.concat(*parts)).drop(*parts)


def _matcher(docs: DataFrame, block: pa.Table, of: str, shingle: int, similarity: float):
    sent = docs.sparkSession.sparkContext.broadcast((block.column("item_id").to_pylist(), block.column("text").to_pylist()))
    made: list[Items] = []

    @F.arrow_udf(of)
    def matches(column: pa.Array) -> pa.Array:
        if not made:
            made.append(Items(*sent.value, shingle, similarity))
        found: list[list] = [[] for _ in range(len(column))]
        for part in texts(column):
            for doc, match in made[0].find(part):
                found[part.first + doc].append(match)
        kinds = pa.struct([("item_id", block.schema.field("item_id").type), ("start", pa.int64()), ("length", pa.int64()),
                           ("similarity", pa.float64())])
        return pa.array(found, pa.list_(kinds))
    return matches


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, ids: list, contents: list[str], shingle: int, similarity: float):
        self.shingle, self.similarity = shingle, similarity
        self.ids, self.keys = [], []
        at = 0
        for part in texts(pa.array(contents, pa.string())):
            hashed = Prefix(part.word_hashes(lower=True))
            for first, last in zip(part.words[:-1], part.words[1:]):
                if last - first >= shingle:
                    place = np.arange(first, last - shingle + 1)
                    self.ids.append(ids[at])
                    self.keys.append(hashed.hash(place, place + shingle))
                at += 1
        self.size = np.array([len(k) for k in self.keys], dtype=np.int64)
        self.counts = [Counter(k.tolist()) for k in self.keys]
        self.prints = np.array([simhash(k) for k in self.keys], dtype=np.uint64)
        # For every shingle the items that have it: a slice of ``holders``.
        pairs = np.array([(key, i) for i, c in enumerate(self.counts) for key in c], dtype=np.uint64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.known, self.first = np.unique(pairs[:, 0], return_index=True)
        self.holders = pairs[:, 1].astype(np.int64)
        self.held = np.diff(np.append(self.first, len(pairs)))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True
        own = self.prints.view(np.uint8).reshape(-1, 8)
        self.near = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ own.T[:, None, :]) <= RADIUS // 8

    def find(self, part: Texts) -> list[tuple[int, tuple]]:
        """The matches in a slice of texts, each with the index of its text."""
        n = len(part.start) - self.shingle + 1
        if n < 1 or not len(self.known):
            return []
        place = np.arange(n)
        keys = Prefix(part.word_hashes(lower=True)).hash(place, place + self.shingle)
        hit = np.flatnonzero(self.maybe[keys & np.uint64(len(self.maybe) - 1)])
        at = np.minimum(np.searchsorted(self.known, keys[hit]), len(self.known) - 1)
        hit, at = hit[self.known[at] == keys[hit]], at[self.known[at] == keys[hit]]
        doc = np.searchsorted(part.words, hit, side="right") - 1
        inside = hit + self.shingle <= part.words[doc + 1]
        hit, at, doc = hit[inside], at[inside], doc[inside]
        # One row for each shingle in the texts and item that has it, by item and place.
        item = self.holders[groups(self.first[at], self.held[at])]
        hit, doc = np.repeat(hit, self.held[at]), np.repeat(doc, self.held[at])
        order = np.lexsort((hit, item))
        item, hit, doc = item[order], hit[order], doc[order]
        windows = set()
        for begin, end in zip(*_stretches(item * len(part) + doc)):
            i, d = int(item[begin]), int(doc[begin])
            size, places = int(self.size[i]), hit[begin:end]
            need = int(np.ceil(self.similarity * size - 1e-9))
            if len(places) < need:
                continue
            low, high = int(part.words[d]), int(part.words[d + 1]) - self.shingle + 1 - size
            if high < low:
                windows.add((d, low, high + size - low))
                continue
            # Windows that hold enough shingles of the item start at most its tolerated rest before or after one.
            rest = size - need
            starts = np.unique(np.concatenate([places + k for k in range(-rest, 1)]))
            starts = starts[(starts >= low) & (starts <= high)]
            held = np.searchsorted(places, starts + size) - np.searchsorted(places, starts)
            windows.update((d, int(s), size) for s in starts[held >= need])
        found: dict[tuple[int, int], list] = {}
        for d, start, size in sorted(windows):
            own = keys[start:start + size]
            whole = size + self.shingle - 1 == part.words[d + 1] - part.words[d]
            for i in self.within(simhash(own), size, whole):
                shared = sum((Counter(own.tolist()) & self.counts[i]).values())
                if (alike := shared / (size + int(self.size[i]) - shared)) >= self.similarity:
                    found.setdefault((d, i), []).append((-alike, start))
        out = []
        for (d, i), places in sorted(found.items()):
            words, taken = min(int(self.size[i]) + self.shingle - 1, int(part.words[d + 1] - part.words[d])), []
            for alike, start in sorted(places):
                k = bisect_left(taken, start)  # only the nearest accepted matches can overlap
                if (k == 0 or start - taken[k - 1] >= words) and (k == len(taken) or taken[k] - start >= words):
                    taken.insert(k, start)
                    out.append((d, (self.ids[i], start - int(part.words[d]), words, -alike)))
        return out

    def within(self, fingerprint: np.uint64, size: int, whole: bool) -> np.ndarray:
        """The items with ``size`` shingles whose fingerprints are at most RADIUS bits from this one.

        For a whole document also longer items, as far as they can reach the similarity.
        """
        own = np.array([fingerprint], dtype=np.uint64).view(np.uint8)
        fits = (self.size >= size) & (self.similarity * self.size <= size + 1e-9) if whole else self.size == size
        some = np.flatnonzero(self.near[np.arange(8), own].any(axis=0) & fits)
        return some[np.bitwise_count(self.prints[some] ^ fingerprint) <= RADIUS]


def simhash(keys: np.ndarray) -> np.uint64:
    """The bits that at least half the hashes have, repeats counted."""
    ones = np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones >= len(keys), bitorder="little").view(np.uint64)[0]


def _stretches(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of equal neighbours begins and ends."""
    begin = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=int)
    return begin, np.append(begin[1:], len(values))
