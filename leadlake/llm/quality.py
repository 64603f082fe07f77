"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look like and what they are decide
together; forward-backward gives each line its chance of being good, and the mean of these chances, weighted
by line length, is the quality of the document, mapped to a probability at the end.

The model is fitted on a bounded number of labelled documents, whose lines take the label of their document.
Fitting and scoring cover whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.words import Prefix, texts

# Documents of each label to train on, about.
SAMPLE_DOCS = 1_500
# Longer documents are several chains in training, so that no step has to follow a whole one.
CHAIN_LINES = 128

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"-()?", b"!", b"|<>{}[]=/\\_",
            b"#$%&*+@^~`", bytes(range(0x80, 0x100))]
FEATURES = len(_CLASSES) + 7
_LOOKUP = np.zeros((len(_CLASSES), 256), dtype=bool)
for _row, _members in zip(_LOOKUP, _CLASSES):
    _row[list(_members)] = True


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of a line's own features, those of the line before and the line after, and a constant
    switch: np.ndarray   # log weights of bad and good after bad and good
    slope: float = 1.0
    shift: float = 0.0

    def score(self, features: np.ndarray, size: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Quality of documents with ``count`` lines each, all lines following each other."""
        lean = _with_neighbours((features - self.mean) / self.scale, count) @ self.weights
        good = np.concatenate([p for _, p in _chances(lean, count, self.switch)]) if len(count) else np.zeros(0)
        order = np.concatenate([where for where, _ in _places(count)]) if len(count) else np.zeros(0, dtype=int)
        chance = np.empty(len(good))
        chance[order] = good
        first = np.cumsum(count) - count
        mean = np.add.reduceat(chance * size, first) / np.add.reduceat(size, first) if len(count) else chance
        return _sigmoid(self.slope * _logit(mean) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and weight of every line that isn't blank, and the number of lines of each text.

    A text without such a line counts as one empty line.
    """
    features, sizes, counts = [], [], []
    for part in texts(column):
        breaks = np.zeros(len(part.data) + 1, dtype=bool)
        breaks[np.flatnonzero(part.data == 0x0A) + 1] = True
        breaks[part.offsets[:-1]] = True
        breaks[-1] = False
        begin = np.flatnonzero(breaks)
        end = np.append(begin[1:], len(part.data))
        first, last = np.searchsorted(part.start, begin), np.searchsorted(part.start, end)
        full = last > first
        begin, end, first, last = begin[full], end[full], first[full], last[full]
        doc = np.searchsorted(part.offsets, begin, side="right") - 1
        count = np.bincount(doc, minlength=len(part))
        size = (end - begin).astype(float)
        kinds = []
        for row in _LOOKUP:
            total = np.concatenate([[0], np.cumsum(row[part.data], dtype=np.int64)])
            kinds.append((total[end] - total[begin]) / size)
        upper, lower = kinds[0], kinds[1]
        words = last - first
        word = part.word_hashes()
        hashes = Prefix(word).hash(first, last)
        same = np.concatenate([[0, 0], np.cumsum(word[1:] == word[:-1])])  # words equal to the one before
        again = np.ones(len(doc))
        again[np.unique(np.stack([doc.astype(np.uint64), hashes]), axis=1, return_index=True)[1]] = 0
        ends = part.data[np.minimum(part.end[last - 1] - 1, max(len(part.data) - 1, 0))] if len(last) else np.zeros(0, np.uint8)
        own = np.stack([*kinds, upper / (upper + lower + 0.01), np.log1p(words), np.log1p(size / np.maximum(words, 1)), again,
                        (same[last] - same[np.minimum(first + 1, last)]) / np.maximum(words, 1), np.isin(ends, list(b".!?")).astype(float), np.ones(len(doc))], axis=1)
        # One empty line for each text without any.
        place = np.repeat(np.cumsum(np.maximum(count, 1)) - np.maximum(count, 1), count)
        place += np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        count = np.maximum(count, 1)
        padded, weight = np.zeros((count.sum(), own.shape[1])), np.ones(count.sum())
        padded[place], weight[place] = own, size
        features.append(padded)
        sizes.append(weight)
        counts.append(count)
    return (np.concatenate(features) if features else np.zeros((0, FEATURES)), np.concatenate(sizes) if sizes else np.zeros(0),
            np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64))


def _with_neighbours(x: np.ndarray, count: np.ndarray) -> np.ndarray:
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    ends = np.cumsum(count)
    before[ends - count] = 0
    after[ends - 1] = 0
    return np.concatenate([x, before, after, np.ones((len(x), 1))], axis=1)


def _places(count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line by line, the places of the k-th lines of all documents that have one; longest documents first."""
    order = np.argsort(-count, kind="stable")
    first = (np.cumsum(count) - count)[order]
    having = len(count) - np.searchsorted(np.sort(count), np.arange(int(count.max())), side="right")
    for k, n in enumerate(having):
        yield first[:n] + k, order[:n]


def _chances(lean: np.ndarray, count: np.ndarray, switch: np.ndarray, pairs: np.ndarray | None = None
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Forward-backward over all documents at once: each step's places and the chances that its lines are good.

    ``pairs``, if given, gets the expected number of each pair of neighbouring states added.
    """
    steps = [where for where, _ in _places(count)]
    good = _sigmoid(lean)
    fits = np.stack([1 - good, good], axis=1) + 1e-12
    weight = np.exp(switch)
    forward = []
    for where in steps:
        now = fits[where] if not forward else (forward[-1][:len(where)] @ weight) * fits[where]
        forward.append(now / now.sum(axis=1, keepdims=True))
    out, after = [], np.ones((0, 2))
    for k in range(len(steps) - 1, -1, -1):
        back = np.ones((len(steps[k]), 2))
        if k + 1 < len(steps):
            message = fits[steps[k + 1]] * after
            back[:len(message)] = message @ weight.T
            if pairs is not None:
                both = forward[k][:len(message), :, None] * weight * message[:, None, :]
                pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back /= back.sum(axis=1, keepdims=True)
        chance = forward[k] * back
        out.append((steps[k], chance[:, 1] / chance.sum(axis=1)))
        after = back
    return iter(out[::-1])


def fit(features: np.ndarray, size: np.ndarray, count: np.ndarray, label: np.ndarray, share: np.ndarray,
        steps: int = 150) -> Model:
    """Fit on documents with labels 0 and 1; ``share`` is how many documents each one stands for.

    The likelihood of the line labels is climbed with Adam steps; then a logistic curve maps the mean
    chance of a document's lines to the chance of label 1. All lines count, in chains of up to ``CHAIN_LINES``.
    """
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = _with_neighbours((features - mean) / scale, count)
    y = np.repeat(label, count).astype(float)
    weight = np.repeat(1 / count, count)  # a document counts once, however long
    theta = np.zeros(x.shape[1] + 4)
    parts = -(-count // CHAIN_LINES)
    chain = np.full(parts.sum(), CHAIN_LINES)
    chain[np.cumsum(parts) - 1] = count - CHAIN_LINES * (parts - 1)
    first = np.cumsum(chain) - chain
    inner = np.ones(len(y), dtype=bool)
    inner[first] = False
    stay = np.array([[np.sum(inner & (y == 0)), 0], [0, np.sum(inner & (y == 1))]], dtype=float)
    total = max(1.0, stay.sum())
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, steps + 1):
        pairs = np.zeros((2, 2))
        chance = np.empty(len(y))
        for where, p in _chances(x @ theta[:-4], chain, theta[-4:].reshape(2, 2), pairs):
            chance[where] = p
        slope = np.concatenate([x.T @ ((y - chance) * weight) / len(count), (stay - pairs).ravel() / total]) - 1e-2 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.05 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    model = Model(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))
    quality = _logit(model.score(features, size, count))
    line = np.stack([quality, np.ones(len(label))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(line @ curve)
        bend = (line * (share * p * (1 - p))[:, None]).T @ line + np.eye(2) * 1e-3 * share.sum()
        curve += np.linalg.solve(bend, line.T @ (share * (label - p)) - 1e-3 * share.sum() * (curve - [1, 0]))
    model.slope, model.shift = max(float(curve[0]), 0.05), float(curve[1])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit a model on about ``sample_docs`` documents of each label (0 and 1), picked by the hash of their id.

    The features of their lines are computed in the tasks; only these are fetched. Rows of ``labels`` without an id or label are ignored;
    an id with several labels takes the least. Without documents of both labels, every text scores the
    share of label 1.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("int").alias("label"))
    size = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = F.lit(2.0 ** 63) * F.when(F.col("label") == 1, min(1, sample_docs / size.get(1, 1))).otherwise(
        min(1, sample_docs / size.get(0, 1)))
    known = known.where(F.shiftrightunsigned(F.xxhash64("id"), 1) <= picked)
    # At most a few thousand rows.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id").select(
        "label", "text").mapInArrow(_feature_batches, "label int, lines int, size binary, features binary").toArrow()
    label, count = (sample.column(c).to_numpy().astype(int) for c in ("label", "lines"))
    weight, features = (np.frombuffer(b"".join(sample.column(c).to_pylist()), dtype=np.float32).astype(float) for c in ("size", "features"))
    features = features.reshape(len(weight), FEATURES)
    if len(set(label.tolist())) < 2:
        ones = (size.get(1, 0) + 0.5) / (sum(size.values()) + 1)
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, float(_logit(np.array(ones))))
    share = np.array([size[k] / (label == k).sum() for k in (0, 1)])[label]
    return fit(features, weight, count, label, share / share.mean())


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, weights and features of the lines of each text."""
    for batch in batches:
        features, size, count = line_features(batch.column("text"))
        ends = np.cumsum(count)
        sizes, rows = ([part.astype(np.float32).tobytes() for part in np.split(x, ends[:-1])] if len(count) else [] for x in (size, features))
        yield pa.record_batch([batch.column("label"), pa.array(count.astype(np.int32)), pa.array(sizes, pa.binary()), pa.array(rows, pa.binary())],
                              names=["label", "lines", "size", "features"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", keep: bool = False,
          name: str = "score") -> DataFrame:
    """The score (0 to 1) of every document in column ``name``, next to its id; with ``keep``, next to all columns.

    Null, empty and blank texts count as one empty line. A column that has the name already is replaced.
    """
    @F.arrow_udf("double")
    def quality(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(*line_features(column.slice(k, 1000))) for k in range(0, len(column), 1000)])
                        if len(column) else np.zeros(0))
    others = [F.col(c) for c in docs.columns if c != name] if keep else [F.col(id_col)]
    return docs.select(*others, quality(text_col).alias(name))
