"""Find stretches of text that repeat with a period, such as a phrase said again and again.

A run is a stretch of words in which words one period apart are equal, over at least four periods. Texts are
compressed into a grammar first (Re-Pair): every round gives each frequent pair of neighbouring symbols a
symbol of its own, until no pair repeats; what is left of a text is halved down to single symbols. Every
run then crosses the middle of some symbol and lies within it. So each symbol is searched once for the runs
that cross its middle, however often it occurs, the finds are carried over to all its places, and what is
part of a longer run is left out.

Frequent pairs go first, but by powers of two of their frequency and all at once where they don't overlap:
that keeps the number of rounds small for any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.words import Prefix, groups, joined, mix, texts

REPEATS = 4
# Periods of so many symbols are tried together, about.
TRIED_TOGETHER = 1 << 20


def with_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6) -> DataFrame:
    """One row per document: the id, ``n_words``, its ``runs`` and ``kept_text``.

    ``runs`` lists the start (words from 0), length and least period of every run of at least ``shortest``
    words and four periods that its neighbouring words don't go on, by start and period. ``kept_text`` has
    the words that no run covers after its first period, joined by one blank. Null, empty and blank texts
    have no words and no runs. Rows with null or repeated ids are treated like all others; other columns are
    ignored. A text is worked on whole by one task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        lambda batches: _run_batches(batches, shortest),
        f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, kept_text string",
    ).withColumnRenamed("id", id_col)


def _run_batches(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            words = np.diff(part.words)
            start, end, period = runs(part.word_hashes(), part.words, shortest)
            of_run = np.searchsorted(part.words, start, side="right") - 1
            found = pa.StructArray.from_arrays([pa.array(start - part.words[of_run]), pa.array(end - start), pa.array(period)],
                                               names=["start", "length", "period"])
            of_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, part.words).astype(np.int32)), found)
            depth = np.zeros(len(part.start) + 1, dtype=np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, end, -1)
            keep = np.cumsum(depth[:-1]) == 0
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[part.words])
            data, offsets = joined(part, keep, kept)
            text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
            yield pa.record_batch([batch.column("id").slice(part.first, len(part)), pa.array(words), of_text, text],
                                  names=["id", "n_words", "runs", "kept_text"])


def runs(words: np.ndarray, first: np.ndarray, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs in texts of hashed words, by start and period.

    ``first`` has the place of each text's first word, and the number of all words.
    """
    ids = np.unique(words, return_inverse=True)[1]
    symbol, start, middle, end = grammar(ids, first)
    long = end - start >= shortest
    symbol, start, middle, end = symbol[long], start[long], middle[long], end[long]
    kinds, place = np.unique(symbol, return_index=True)
    of, lo, hi, period = _crossing(ids, Prefix(words), start[place], middle[place], end[place], shortest)

    # From the one place where a symbol was searched to all its places.
    kind = np.searchsorted(kinds, symbol)
    begin, over = np.searchsorted(of, kind), np.searchsorted(of, kind, side="right")
    find = groups(begin, over - begin)
    moved = np.repeat(start - start[place][kind], over - begin)
    lo, hi, period = lo[find] + moved, hi[find] + moved, period[find]

    # Stretches of one run overlap; the run itself starts first and ends last.
    order = np.lexsort((-hi, lo, period))
    lo, hi, period = lo[order], hi[order], period[order]
    reach = period * (len(words) + 1) + hi
    whole = np.ones(len(reach), dtype=bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    lo, hi, period = lo[whole], hi[whole], period[whole]
    order = np.lexsort((period, lo))
    return lo[order], hi[order], period[order]


def grammar(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place of every symbol that stands for two others: the symbol, its start, middle and end.

    Equal symbols stand for equal words, halved at the same word.
    """
    symbol, text = ids.astype(np.int64), np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(ids) + 1)
    new = int(symbol.max()) + 1 if len(symbol) else 0
    places: list[tuple[np.ndarray, ...]] = []

    def replace(left: np.ndarray, names: np.ndarray) -> None:
        nonlocal symbol, text, at
        places.append((names, at[left], at[left + 1], at[left + 2]))
        symbol[left] = names
        stay = np.ones(len(at), dtype=bool)
        stay[left + 1] = False
        symbol, text, at = symbol[stay[:-1]], text[stay[:-1]], at[stay]

    while True:
        left = np.flatnonzero(text[1:] == text[:-1])
        pairs, which, count = np.unique(symbol[left] * new + symbol[left + 1], return_inverse=True, return_counts=True)
        if not (count > 1).any():
            break
        spread = mix(pairs.astype(np.uint64)) >> np.uint64(8)
        rank = np.where(count > 1, (np.log2(count).astype(np.uint64) + np.uint64(1)) << np.uint64(56) | spread, np.uint64(0))
        # The rank of the pair that starts at each symbol, with a pair of no rank before the first and after the last.
        ranks = np.zeros(len(symbol) + 2, dtype=np.uint64)
        ranks[left + 1] = rank[which]
        # Neighbouring pairs of one rank are one symbol repeated: of these every other pair is taken.
        begin = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
        level = ranks[begin]
        top = np.flatnonzero((level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])) + 1
        size = (begin[top + 1] - begin[top] + 1) // 2
        taken = np.repeat(begin[top], size) + 2 * groups(np.zeros(len(top), dtype=np.int64), size) - 1
        replace(taken, new + which[np.searchsorted(left, taken)])
        new += len(pairs)
    while True:
        place = np.arange(len(symbol)) - np.searchsorted(text, text)
        left = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(left):
            break
        replace(left, new + np.arange(len(left)))
        new += len(left)
    none = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(column) for column in zip(*places)) if places else (none, none, none, none)


def _crossing(ids: np.ndarray, hashed: Prefix, start: np.ndarray, middle: np.ndarray, end: np.ndarray,
              shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs within ``start`` to ``end`` that reach ``middle``: which stretch, from, to, period.

    Such a run has two whole periods on one side of the middle, so only periods that repeat there are followed.
    """
    found = []
    most = np.minimum((end - start) // REPEATS, np.maximum(middle - start, end - middle) // 2)
    edges = np.cumsum(most)
    begin = 0
    while begin < len(start):
        done = edges[begin - 1] if begin else 0
        stop = max(int(np.searchsorted(edges, done + TRIED_TOGETHER, side="right")), begin + 1)
        which = np.repeat(np.arange(begin, stop), most[begin:stop])
        period = groups(np.ones(stop - begin, dtype=np.int64), most[begin:stop])
        for before in (True, False):
            room = (middle - start if before else end - middle)[which]
            fits = np.flatnonzero(2 * period <= room)
            of, q = which[fits], period[fits]
            m = middle[of]
            same = ids[m - 1] == ids[m - 1 - q] if before else ids[m] == ids[m + q]
            of, q, m = of[same], q[same], m[same]
            at = m - 2 * q if before else m
            twice = hashed.hash(at, at + q) == hashed.hash(at + q, at + 2 * q)
            of, q, at = of[twice], q[twice], at[twice]
            lo = at - _equal(hashed, at, at + q, at - start[of], backwards=True)
            hi = at + 2 * q + _equal(hashed, at + 2 * q, at + q, end[of] - at - 2 * q)
            long = hi - lo >= np.maximum(shortest, REPEATS * q)
            found.append((of[long], lo[long], hi[long], q[long]))
        begin = stop
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    of, lo, hi, q = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((q, hi, lo, of))
    of, lo, hi, q = of[order], lo[order], hi[order], q[order]
    # A stretch with a period also has its multiples: the least counts.
    least = np.ones(len(of), dtype=bool)
    least[1:] = (of[1:] != of[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])
    return of[least], lo[least], hi[least], q[least]


def _equal(hashed: Prefix, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on (or before them) are equal, up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        n = (low + high + 1) // 2
        same = hashed.hash(a - n, a) == hashed.hash(b - n, b) if backwards else hashed.hash(a, a + n) == hashed.hash(b, b + n)
        low, high = np.where(same, n, low), np.where(same, high, n - 1)
    return low
