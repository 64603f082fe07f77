"""Remove passages that repeat anywhere in a corpus, found by doubling the length of repeated windows.

A passage counts from ``window`` words on (35 by default). Three lengths are tried, each about twice the
one before, and only what repeats at one length is tried at the next:

1. windows of a quarter of the length. Of the short windows inside every full window one is picked by its
   hash alone, so equal full windows pick equal short ones and about one position in fourteen is kept;
2. the same windows extended to half the length, to the right or, near the end of the full window, to the
   left;
3. full windows. Neighbouring full windows with the same picked short window form a run. Where all copies
   of a short window lie in equal runs, the runs repeat whole; only where they differ (at the edges of a
   passage) is every full window of one copy of each run hashed and compared.

Words, hashes and windows are array operations inside the tasks; matching is grouping and joining on 64-bit
hashes, with map-side aggregation, so no group of copies has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import discard, stored
from leadlake.llm.words import Prefix, Texts, groups, joined, mix, sliding_min, texts

_LOW = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Every document with the words left after removing repeated passages.

    A word goes if any window of ``window`` words around it also starts elsewhere in the corpus, in the
    same document or another one; all copies go, the first included. Returns one row per input row: the
    id, ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by one blank). Null and empty
    texts give no words; texts shorter than a window keep all. Ids may be null or repeated: rows are
    matched by their text. Other columns are ignored.
    """
    if not 8 <= window <= 60:
        raise ValueError("window must be 8 to 60 words")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "t", F.xxhash64("text"))
    runs = rows.select("t", "text").mapInArrow(
        lambda batches: _run_batches(batches, window), "t long, short long, half long, run long, lo int, n int")
    short = _keep_repeated(runs, "short", ["t", "half", "run", "lo", "n"])
    repeated = _keep_repeated(short, "half", short.columns)
    discard(short)

    kinds = stored(repeated.groupBy("half").agg((F.min("run") == F.max("run")).alias("whole")), "kinds")
    known = repeated.join(kinds, "half")
    mixed = known.where("not whole")
    one_copy = stored(mixed.groupBy("run").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("t", "lo", "n")).alias("at")), "runs")
    wanted = one_copy.groupBy("at.t").agg(F.collect_list(F.struct("run", "at.lo", "at.n")).alias("runs"))
    windows = stored(rows.dropDuplicates(["t"]).join(wanted, "t").select("text", "runs").mapInArrow(
        lambda batches: _window_batches(batches, window), "full long, run long, at int"), "full-windows")
    place = F.struct("run", "at")
    again = windows.groupBy("full").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("full")
    every = F.lit(-1).cast("long")
    again = stored(again, "repeated-full")
    masks = windows.join(again, "full").select("run", F.expr("shiftleft(1L, at)").alias("mask")).unionByName(
        one_copy.where("copies > 1").select("run", every.alias("mask"))).groupBy("run").agg(F.bit_or("mask").alias("mask"))
    masks = stored(masks, "masks")
    discard(one_copy, windows, again)

    marks = known.where("whole").select("t", "lo", "n", every.alias("mask")).unionByName(
        mixed.join(masks, "run").select("t", "lo", "n", "mask"))
    marks = marks.groupBy("t").agg(F.collect_set(F.struct("lo", "n", "mask")).alias("marks"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(marks, "t", "left").select("id", "text", "marks").mapInArrow(
        lambda batches: _kept_batches(batches, window),
        f"id {id_type}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def _keep_repeated(runs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """These columns of the rows whose key occurs more than once.

    The keys are written first: Spark splits a hot key only where both sides of a join come straight from
    a shuffle.
    """
    keys = stored(runs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key), key)
    repeated = stored(runs.join(keys, key).select(columns), f"repeated-{key}")
    discard(keys)
    return repeated


def _run_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("t").to_numpy()
        for part in texts(batch.column("text")):
            doc, columns = _runs(part, window)
            yield pa.record_batch([pa.array(c) for c in (keys[part.first + doc], *columns)],
                                  names=["t", "short", "half", "run", "lo", "n"])


def _runs(part: Texts, window: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Runs of full windows with the same picked short window: their text, and their columns.

    ``short`` and ``half`` hash the picked window and its extension, ``run`` all words of the run; ``lo``
    is the first window's place in its text and ``n`` the number of windows.
    """
    short = -(-window // 4)
    half = 2 * short
    n = len(part.start)
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return none, (none, none, none, none.astype(np.int32), none.astype(np.int32))
    hashed = Prefix(part.word_hashes())
    place = np.arange(n - short + 1)
    # The hash above, the place below: the least of a stretch is its least hash, the leftmost of equal ones.
    picked = sliding_min((hashed.hash(place, place + short) & ~_LOW) | place.astype(np.uint64), window - short + 1)
    picked = (picked & _LOW).astype(np.int64)
    of_word = np.repeat(np.arange(len(part)), np.diff(part.words))
    first = np.flatnonzero(part.words[of_word[:n - window + 1] + 1] >= np.arange(window, n + 1))
    picked = picked[first]
    to_right = picked - first + half <= window
    new = np.ones(len(first), dtype=bool)
    new[1:] = (picked[1:] != picked[:-1]) | (to_right[1:] != to_right[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(first)))
    lo, pick, right = first[at], picked[at], to_right[at]
    begin = np.where(right, pick, pick + short - half)
    columns = (hashed.hash(pick, pick + short),
               mix(hashed.hash(begin, begin + half) + right.astype(np.uint64)),
               hashed.hash(lo, lo + count - 1 + window))
    doc = of_word[lo]
    return doc, (*(c.view(np.int64) for c in columns), (lo - part.words[doc]).astype(np.int32), count.astype(np.int32))


def _listed(column: pa.Array, part: Texts) -> tuple[np.ndarray, pa.StructArray]:
    """The list items of the slice's texts, with the index of each item's text in the slice."""
    column = column.slice(part.first, len(part))
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.repeat(np.arange(len(part)), sizes), column.flatten()


def _window_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hashes of all full windows of the listed runs."""
    for batch in batches:
        for part in texts(batch.column("text")):
            doc, runs = _listed(batch.column("runs"), part)
            hashed = Prefix(part.word_hashes())
            size = runs.field("n").to_numpy().astype(np.int64)
            lo = groups(part.words[doc] + runs.field("lo").to_numpy(), size)
            yield pa.record_batch([
                pa.array(hashed.hash(lo, lo + window).view(np.int64)),
                pa.array(np.repeat(runs.field("run").to_numpy(), size)),
                pa.array(groups(np.zeros(len(size), dtype=np.int64), size).astype(np.int32)),
            ], names=["full", "run", "at"])


def _kept_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words that no marked window covers."""
    for batch in batches:
        for part in texts(batch.column("text")):
            doc, marks = _listed(batch.column("marks"), part)
            size = marks.field("n").to_numpy().astype(np.int64)
            mask = np.repeat(marks.field("mask").to_numpy(), size)
            at = groups(np.zeros(len(size), dtype=np.int64), size)
            lo = np.repeat(part.words[doc] + marks.field("lo").to_numpy(), size) + at
            lo = lo[(mask >> at) & 1 == 1]
            depth = np.zeros(len(part.start) + 1, dtype=np.int64)
            np.add.at(depth, lo, 1)
            np.add.at(depth, lo + window, -1)
            keep = np.cumsum(depth[:-1]) == 0
            words = np.diff(part.words)
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[part.words])
            ids = batch.column("id").slice(part.first, len(part))
            data, offsets = joined(part, keep, kept)
            text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
            yield pa.record_batch([ids, pa.array(words), pa.array(words - kept), text],
                                  names=["id", "n_words", "n_removed", "kept_text"])
