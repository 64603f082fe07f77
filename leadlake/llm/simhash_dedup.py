"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Two fingerprints that differ in at most ``max_bits`` of 64 bits differ in at most half as many in one of
their two halves. So each half gets a tree of its own: a node holds a vantage point and a distance, the
fingerprints up to that distance go to one child and the others to the other child. By the triangle
inequality only fingerprints close to that distance can have partners on both sides; only they visit the
other child too. The leaves are the shards: Spark groups the fingerprints and visitors of a leaf and
compares them exactly.

The trees are fitted on a bounded sample of fingerprints; every fingerprint is then placed, and a leaf that
holds more than it should is dealt over several groups. Equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.forest import Forest
from leadlake.llm.storage import stored
from leadlake.llm.words import LOWER, Texts, joined, texts
from leadlake.operators.graph import component_labels

SEED = 42
# The trees are fitted on this share of the fingerprints, or about this many if that is less, but at least on the
# lowest share, so that leaves don't grow with the table; a group should hold LEAF_ROWS.
TREE_SHARE, LOWEST_SHARE = 1 / 8, 1 / 500
TREE_SAMPLE = 100_000
LEAF_ROWS = 8_192
_LANES = np.uint64(0x0101010101010101)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The SimHash of every document: columns of the id's name and ``fingerprint`` (64 bits as a long).

    A to Z are lower-cased; each run of ``shingle`` words, joined by blanks, is hashed with XXH64, repeats
    included, and a bit is set if over half the hashes have it. A shorter text is one shingle; null, empty
    and blank texts have fingerprint zero.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _fingerprint_batches(batches, shingle),
                           f"id {id_type}, fingerprint long").withColumnRenamed("id", id_col)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Every document with its ``fingerprint`` and the least id it is linked to, ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and links carry on. One
    row per input row; a null id never is the least one unless its component has no other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    labels = component_labels(links(least.select("fingerprint"), max_bits))
    grouped = least.join(labels.select(F.col("id").alias("fingerprint"), "label"), "fingerprint", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "fingerprint"))
    component = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(component, "label").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Within one group of a leaf, fingerprints that are linked over others get one link to the least of them.
    """
    total = prints.count()
    # Picked by hash.
    share = min(TREE_SHARE, max(TREE_SAMPLE / max(1, total), LOWEST_SHARE))
    picked = prints.where(F.shiftrightunsigned(F.xxhash64("fingerprint"), 1) <= 2.0 ** 63 * share)
    sample = picked.select("fingerprint").toArrow().column(0).to_numpy().view(np.uint64)  # eight bytes each
    trees = [Tree.fit((sample >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF), total, max_bits // 2) for half in (0, 1)]
    placed = prints.select("fingerprint").mapInArrow(lambda batches: _place_batches(batches, trees),
                                                     "fingerprint long, leaf long, home boolean")
    return placed.groupBy("leaf").applyInPandas(lambda rows: _compare(rows, max_bits), "src long, dst long")


@dataclass
class Tree:
    """A vantage-point tree over 32-bit values; a leaf has no children."""

    leaf: int = 0
    groups: int = 1
    point: np.uint64 = np.uint64(0)
    distance: int = 0
    radius: int = 0
    near: Tree | None = None
    far: Tree | None = None

    @staticmethod
    def fit(sample: np.ndarray, total: int, radius: int) -> Tree:
        """A tree whose leaves should hold LEAF_ROWS of ``total`` values; ``radius`` is the widest search."""
        count = [0]
        each = total / max(1, len(sample))

        def grow(values: np.ndarray) -> Tree:
            rows = len(values) * each
            best = None
            if rows > LEAF_ROWS and len(values) >= 64:
                for point in values[:: len(values) // 8][:8]:
                    apart = np.bitwise_count(values ^ point)
                    distance = int(np.median(apart))
                    for cut in (distance - 1, distance):
                        near, both = (apart <= cut).mean(), (np.abs(apart.astype(int) - cut) <= radius).mean()
                        cost = max(near, 1 - near) + both / 2
                        if 0 < near < 1 and cost < 0.95 and (best is None or cost < best[0]):
                            best = cost, point, cut, apart <= cut
            if best is None:
                count[0] += 1
                return Tree(leaf=count[0], groups=max(1, round(rows / LEAF_ROWS)))
            _, point, cut, inside = best
            return Tree(point=point, distance=cut, radius=radius, near=grow(values[inside]), far=grow(values[~inside]))

        return grow(sample)

    def place(self, values: np.ndarray, home: np.ndarray, visit: np.ndarray) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
        """The leaves, with the indices of the values at home there and of those that only search there."""
        if not len(home) and not len(visit):
            return
        if self.near is None:
            yield self, home, visit
            return
        at_home, visiting = np.bitwise_count(values[home] ^ self.point), np.bitwise_count(values[visit] ^ self.point)
        inside = at_home <= self.distance
        yield from self.near.place(values, home[inside], np.concatenate(
            [visit[visiting <= self.distance + self.radius], home[~inside & (at_home <= self.distance + self.radius)]]))
        yield from self.far.place(values, home[~inside], visit[visiting.astype(int) > self.distance - self.radius])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            ids = batch.column("id").slice(part.first, len(part))
            yield pa.record_batch([ids, pa.array(_fingerprints(part, shingle).view(np.int64))], names=["id", "fingerprint"])


def _fingerprints(part: Texts, shingle: int) -> np.ndarray:
    words = np.diff(part.words)
    part.data = LOWER[part.data]
    data, _ = joined(part, np.ones(len(part.start), dtype=bool), words)
    size = part.end - part.start
    last = np.zeros(len(size), dtype=np.int64)
    last[part.words[1:][words > 0] - 1] = 1
    end = np.cumsum(size + 1 - last) - (1 - last)
    start = end - size
    count = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    first = np.repeat(part.words[:-1], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    until = np.minimum(first + shingle, np.repeat(part.words[1:], count)) - 1
    data, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(start[first].tolist(), end[until].tolist())),
                         dtype=np.uint64, count=len(first))
    return _majority(hashes, count)


def _majority(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each stretch of ``count`` hashes the bits that over half of them have.

    Eight bits are counted at once, each in a byte of its own, over up to 255 hashes; then those counts are
    added up.
    """
    out = np.zeros(len(count), dtype=np.uint64)
    full = np.flatnonzero(count)
    if not len(full):
        return out
    n = count[full]
    blocks = -(-n // 255)
    begin = np.cumsum(n) - n
    first_block = np.cumsum(blocks) - blocks
    starts = np.repeat(begin, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
        ones = (2 * counts > n[:, None]).astype(np.uint64)
        out[full] |= (ones << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(axis=1, dtype=np.uint64)
    return out


def _place_batches(batches: Iterator[pa.RecordBatch], trees: list[Tree]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        every, none = np.arange(len(prints)), np.zeros(0, dtype=np.int64)
        rows, leaves, homes = [none], [none], [none.astype(bool)]
        for half, tree in enumerate(trees):
            values = (prints.view(np.uint64) >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
            for leaf, home, visit in tree.place(values, every, none):
                own = prints[home] % leaf.groups
                for group in range(leaf.groups):
                    here = own == group
                    rows += [home[here], home[~here], visit]
                    homes += [np.ones(here.sum(), dtype=bool), np.zeros(len(home) - here.sum() + len(visit), dtype=bool)]
                    leaves.append(np.full(len(home) + len(visit), ((leaf.leaf << 24) + group) * 2 + half))
        yield pa.record_batch([pa.array(prints[np.concatenate(rows)]), pa.array(np.concatenate(leaves)),
                               pa.array(np.concatenate(homes))], names=["fingerprint", "leaf", "home"])


def _compare(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Compare the fingerprints at home in a group with each other and with the visitors."""
    rows = rows.sort_values(["home", "fingerprint"], ascending=[False, True])
    prints = rows["fingerprint"].to_numpy()
    values, home = prints.view(np.uint64), int(rows["home"].sum())
    forest = Forest(len(values))
    for begin in range(0, home, 64):
        apart = np.bitwise_count(values[begin:min(begin + 64, home), None] ^ values[None, begin:])
        a, b = np.nonzero(apart <= max_bits)
        forest.link(a[a < b] + begin, b[a < b] + begin)
    a, b = forest.links()
    return pd.DataFrame({"src": prints[a], "dst": prints[b]})
