"""Whiten embeddings: project them on the principal components of their covariance, each scaled to variance one.

Components become integers first, so counts, sums and distances from the mean are exact at any size. Sums and
products are formed in the tasks; only sums and one matrix of the vectors' dimensions reach the driver.

The matrix is decomposed in single precision. Its eigenvectors are then corrected by the iteration of Ogita and
Aishima, which consists of matrix products in extended precision and doubles the number of right digits each time.
Where eigenvalues lie too close together for it, the matrix is shifted and projected on their eigenvectors, and
this small problem is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import stored

# Components are multiplied by the first number, rounded down, and raised by the second.
SCALE, SHIFT = 64, 1_000_000


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the first principal components: one row for each vector and component.

    The covariance is that of the distinct integer vectors. Columns: the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null, empty or hold null or infinite entries have no rows; nor have vectors of another
    length than most (of equally frequent lengths: the greater). A component without variance has a null in
    ``whitened``; if no component has variance, also in ``explained``. Rows with null or repeated ids are
    treated like all others; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = vectors.schema[id_col].dataType.simpleString()
    whole = rows.mapInArrow(_whole_batches, f"id {id_type}, size int, x binary")
    distinct = stored(whole.select("size", "x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    distinct = distinct.where(F.col("size") == size)
    total = np.zeros(size, dtype=np.int64)
    sums = distinct.mapInArrow(lambda batches: _sum_batches(batches, size), "i int, total long")
    for i, s in sums.groupBy("i").agg(F.sum("total")).collect():  # one row for each dimension
        total[i] = s

    variance, axes = eigen(_products(distinct, size, size, lambda x: _centred(x, n, total)) / max(n, 1))
    least = size * np.finfo(float).eps * max(variance.max(initial=0), 0)
    share = variance / variance.sum() if variance.max(initial=0) > 0 else np.full(size, np.nan)
    used = min(components, size)
    varied = int((variance[:used] > least).sum())
    turn = axes[:, :varied] / np.sqrt(variance[:varied])
    covariance = _products(distinct, size, varied, lambda x: _centred(x, n, total) @ turn) / max(n, 1)
    error = float(np.abs(covariance - np.eye(varied)).max(initial=0))
    return whole.where(F.col("size") == size).mapInArrow(
        lambda batches: _whitened_batches(batches, n, total, turn, share[:used], error),
        f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    ).withColumnRenamed("id", id_col)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, both to double precision."""
    size = len(matrix)
    exact = matrix.astype(np.longdouble)
    scale = np.abs(exact).max(initial=0)
    if not scale > 0:
        return np.zeros(size), np.eye(size)
    exact = exact / scale
    x = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    identity = np.eye(size, dtype=np.longdouble)
    for _ in range(12):
        apart = identity - x.T @ x
        inner = x.T @ exact @ x
        inner = (inner + inner.T) / 2
        value = np.diag(inner) / (1 - np.diag(apart))
        order = np.argsort(-value, kind="stable")
        x, value, apart, inner = x[:, order], value[order], apart[np.ix_(order, order)], inner[np.ix_(order, order)]
        off = np.linalg.norm((inner - np.diag(value)).astype(float))
        close = 2 * (off + np.linalg.norm(exact.astype(float)) * np.linalg.norm(apart.astype(float)))
        gap = value[None, :] - value[:, None]
        far = np.abs(gap) > close
        # The correction has a part that restores right angles and one that turns the axes; rounding leaves the turn a turn.
        turned = inner + (value[None, :] + value[:, None]) / 2 * apart
        change = apart / 2 + np.where(far, turned / np.where(far, gap, 1), 0)
        x = x + x @ change
        for part in _clusters(value, close):
            own = x[:, part]
            middle = value[part].mean()
            small = own.T @ (exact @ own - middle * own)
            small = (small + small.T) / 2
            most = np.abs(small).max()
            if most > 0:
                x[:, part] = own @ np.linalg.eigh((small / most).astype(float))[1][:, ::-1].astype(np.longdouble)
        if np.abs(change).max() < 1e-17:
            break
    value = np.einsum("ij,ij->j", x, exact @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-value, kind="stable")
    return (value[order] * scale).astype(float), x[:, order].astype(float)


def _clusters(value: np.ndarray, close: float) -> list[slice]:
    """The stretches of falling eigenvalues in which neighbours are too close."""
    edges = np.flatnonzero(np.concatenate([[True], value[:-1] - value[1:] > close, [True]]))
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]


def _products(distinct: DataFrame, length: int, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the prepared vector times itself.

    ``length`` is that of the vectors, ``size`` that of the prepared ones.
    """
    width = len(np.triu_indices(size)[0])
    out = np.zeros((size, size))
    if width:
        sums = distinct.mapInArrow(lambda batches: _product_batches(batches, length, size, prepare), "place int, total double")
        found = sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()  # one row for each entry
        upper = np.zeros(width)
        upper[found.column("place").to_numpy()] = found.column("total").to_numpy()
        out[np.triu_indices(size)] = upper
    return out + np.triu(out, 1).T


def _whole_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The integer vectors of all usable rows."""
    for batch in batches:
        column = batch.column("vector")
        sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        entries = column.flatten().to_numpy(zero_copy_only=False)  # null becomes not a number
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
        ends = np.cumsum(sizes)
        usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
        entries = entries[np.repeat(usable, sizes)]
        x = np.floor(SCALE * entries).astype("<i8") + SHIFT
        offsets = np.concatenate([[0], np.cumsum(sizes[usable])]).astype(np.int32) * 8
        yield pa.record_batch([batch.column("id").filter(pa.array(usable)), pa.array(sizes[usable].astype(np.int32)),
                               pa.BinaryArray.from_buffers(pa.binary(), int(usable.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(x)])],
                              names=["id", "size", "x"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    if not len(column):
        return np.zeros((0, size), dtype=np.int64)
    _, where, data = column.buffers()
    first = np.frombuffer(where, dtype=np.int32)[column.offset]
    return np.frombuffer(data, dtype="<i8", count=len(column) * size, offset=int(first)).reshape(len(column), size)


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """The vectors less their mean; the difference is exact before the division."""
    return (n * x - total) / max(n, 1)


def _sum_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, dtype=np.int64)
    for batch in batches:
        total += _matrix(batch.column("x"), size).sum(axis=0)
    yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["i", "total"])


def _product_batches(batches: Iterator[pa.RecordBatch], length: int, size: int, prepare: Callable[[np.ndarray], np.ndarray]
                     ) -> Iterator[pa.RecordBatch]:
    total = np.zeros((size, size))
    for batch in batches:
        ready = prepare(_matrix(batch.column("x"), length))
        total += ready.T @ ready
    upper = total[np.triu_indices(size)]
    yield pa.record_batch([pa.array(np.arange(len(upper), dtype=np.int32)), pa.array(upper)], names=["place", "total"])


def _whitened_batches(batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray, turn: np.ndarray, share: np.ndarray,
                      error: float) -> Iterator[pa.RecordBatch]:
    size, used, varied = len(total), len(share), turn.shape[1]
    for batch in batches:
        x = _matrix(batch.column("x"), size)
        away = n * x - total
        out = np.full((len(x), used), np.nan)
        out[:, :varied] = _centred(x, n, total) @ turn
        # Whole numbers beyond 64 bits where the squares need them.
        wide = float(np.abs(away).max(initial=0)) ** 2 * size >= 2.0 ** 62
        squares = ((away.astype(object) if wide else away) ** 2).sum(axis=1)
        deviation = pa.array(squares.tolist(), pa.decimal128(38, 0)) if wide else pa.array(squares).cast(pa.decimal128(38, 0))
        row = np.repeat(np.arange(len(x)), used)
        yield pa.record_batch([
            batch.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(row), n)), deviation.take(pa.array(row)), pa.array(out.ravel(), from_pandas=True),
            pa.array(np.tile(share, len(x)), from_pandas=True), pa.array(np.full(len(row), error)),
        ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
