"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most epsilon = sqrt(2 - 2c) apart, and so are their
projections on the leading principal dimensions. The vectors of a label are sorted by their grid cell of
width epsilon in these dimensions and cut into blocks. Two blocks are joined only if their bounding boxes
come within epsilon of each other; a join halves the longer interval again and again, skipping what is
provably too far apart, until small intervals are compared exactly.

The principal dimensions come from a bounded sample. Any orthogonal directions give the same result; good
ones skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.forest import Forest
from leadlake.llm.storage import stored
from leadlake.operators.graph import component_labels

SAMPLE = 20_000      # vectors that the principal dimensions are fitted on, about
DIMENSIONS = 6
BLOCK_ROWS = 1_024
LEAF_ROWS = 128


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: the id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label are linked if their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the least id reachable over
    links, and ``kept`` marks the vector with that id. Rows with a null label or vector, a zero vector, or
    null or infinite components link with nothing. Vectors of different lengths never link. Equal vectors
    are compared once and counted fully. Other columns are ignored.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("group", F.concat_ws(":", F.col("label").cast("string"), F.size("vector").cast("string")))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("group", "vector")))
    known = rows.where("node is not null")
    nodes = stored(known.groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"),
                                             F.first("group").alias("group"), F.first("vector").alias("vector")), "vectors")
    found = stored(_joined(nodes, cosine), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(found.where("node <> root").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    nodes = nodes.select("node", "least", "copies").join(linked, "node", "left").join(
        labels.select(F.col("id").alias("node"), "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    component = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    nodes = stored(nodes.join(component, "label").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector-components")
    return rows.select("id", "node").join(nodes, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))


def _joined(nodes: DataFrame, cosine: float) -> DataFrame:
    """For every linked vector of every pair of blocks: its number of links, and a root that connects its group."""
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-7  # with room for rounding
    total = nodes.count()
    axes = _principal_axes(nodes.where(F.shiftrightunsigned(F.xxhash64("node"), 1) <= 2.0 ** 63 * min(1, SAMPLE / max(1, total))))
    cells = [f"cell{k}" for k in range(DIMENSIONS)]
    placed = nodes.mapInPandas(lambda parts: _place(parts, axes, epsilon),
                               "node long, copies long, group string, vector array<double>, "
                               + ", ".join(f"cell{k} int, at{k} double" for k in range(DIMENSIONS)))
    # The node ends the order, so that one crowded cell still spreads over several partitions.
    ordered = placed.repartitionByRange("group", *cells, "node").sortWithinPartitions("group", *cells, "node")
    near = [f"at{k}" for k in range(DIMENSIONS)]
    blocks = stored(ordered.mapInPandas(_number_blocks, "block long, node long, copies long, group string, vector array<double>, "
                                        + ", ".join(f"{c} double" for c in near)), "vector-blocks")
    boxes = stored(blocks.groupBy("block", "group").agg(*[f(c).alias(f"{n}_{c}") for c in near for n, f in (("low", F.min), ("high", F.max))]),
                   "vector-boxes")
    pairs = _close_boxes(boxes, near, epsilon)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    members = blocks.select("block", "node", "copies", "vector").join(sides, "block")
    return members.groupBy("a", "b").applyInPandas(lambda rows: _compare(rows, axes, epsilon, cosine),
                                                   "node long, links long, root long")


def _close_boxes(boxes: DataFrame, near: list[str], epsilon: float) -> DataFrame:
    """Pairs of blocks (each with itself, too) of one group whose boxes are at most epsilon apart.

    Boxes meet in the strips that they reach in the first dimension, which are as wide as epsilon, but no less than a
    thousandth of the whole; a pair counts in the first strip that both reach.
    """
    strip = lambda c: F.floor(F.col(c) / max(epsilon, 2e-3))
    boxes = boxes.withColumns({"from": strip(f"low_{near[0]}"), "to": strip(f"high_{near[0]}") + 1})
    reached = boxes.withColumn("strip", F.explode(F.sequence("from", "to")))
    a = reached.select([F.col(c).alias(f"a_{c}") for c in reached.columns])
    b = reached.select([F.col(c).alias(f"b_{c}") for c in reached.columns])
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"a_low_{c}") - F.col(f"b_high_{c}"), F.col(f"b_low_{c}") - F.col(f"a_high_{c}")), 2)
              for c in near)
    return a.join(b, (F.col("a_group") == F.col("b_group")) & (F.col("a_strip") == F.col("b_strip"))
                  & (F.col("a_block") <= F.col("b_block"))
                  & (F.col("a_strip") == F.greatest("a_from", "b_from")) & (gap <= epsilon ** 2)).select(
        F.col("a_block").alias("a"), F.col("b_block").alias("b"))


def _unit(vectors: list | pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, and their lengths; divided by their largest component first, so that squares stay finite."""
    x = np.stack(list(vectors)).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x, np.sqrt((x * x).sum(axis=1))


def _principal_axes(sample: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal directions of the unit vectors of each length."""
    vectors: dict[int, list] = {}
    for row in sample.select("vector").toArrow().column("vector").to_pylist():
        vectors.setdefault(len(row), []).append(row)
    axes = {}
    for size, rows in vectors.items():
        x, norm = _unit(rows)
        x /= norm[:, None]
        axes[size] = np.linalg.eigh(np.cov(x.T, bias=True).reshape(size, size))[1][:, ::-1][:, :DIMENSIONS]
    return axes


def _project(x: np.ndarray, norm: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Places in the leading dimensions; missing dimensions are zero."""
    axis = axes.get(x.shape[1], np.eye(x.shape[1])[:, :DIMENSIONS])
    out = np.zeros((len(x), DIMENSIONS))
    out[:, :axis.shape[1]] = (x / norm[:, None]) @ axis
    return out


def _place(parts: Iterator[pd.DataFrame], axes: dict[int, np.ndarray], epsilon: float) -> Iterator[pd.DataFrame]:
    for part in parts:
        for _, rows in part.groupby(part["vector"].map(len)):
            at = _project(*_unit(rows["vector"]), axes)
            out = rows[["node", "copies", "group", "vector"]].copy()
            for k in range(DIMENSIONS):
                out[f"cell{k}"] = np.floor(at[:, k] / epsilon).astype(np.int32)
                out[f"at{k}"] = at[:, k]
            yield out


def _number_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a sorted partition into blocks of one group and at most BLOCK_ROWS rows."""
    from pyspark import TaskContext

    block, filled, last = TaskContext.get().partitionId() << 32, 0, None
    for part in parts:
        numbers = []
        for group in part["group"]:
            if last is not None and (group != last or filled == BLOCK_ROWS):
                block, filled = block + 1, 0
            last, filled = group, filled + 1
            numbers.append(block)
        part["block"] = numbers
        yield part[["block", "node", "copies", "group", "vector", *[f"at{k}" for k in range(DIMENSIONS)]]]


def _compare(rows: pd.DataFrame, axes: dict[int, np.ndarray], epsilon: float, cosine: float) -> pd.DataFrame:
    """Join two blocks, or one with itself."""
    x, norm = _unit(rows["vector"])
    at = _project(x, norm, axes)
    cells = np.floor(at / epsilon)
    order = np.lexsort((*cells.T[::-1], rows["block"]))
    x, norm, at = x[order], norm[order], at[order]
    node, copies = rows["node"].to_numpy()[order], rows["copies"].to_numpy()[order]
    links, forest = np.zeros(len(x), dtype=np.int64), Forest(len(x))

    def join(a: int, a_end: int, b: int, b_end: int) -> None:
        gap = np.maximum(0, np.maximum(at[a:a_end].min(axis=0) - at[b:b_end].max(axis=0),
                                       at[b:b_end].min(axis=0) - at[a:a_end].max(axis=0)))
        if (gap * gap).sum() > epsilon ** 2:
            return
        if max(a_end - a, b_end - b) <= LEAF_ROWS:
            close = (x[a:a_end] @ x[b:b_end].T) / (norm[a:a_end, None] * norm[None, b:b_end]) >= cosine
            if a == b:
                np.fill_diagonal(close, False)
            else:
                links[b:b_end] += copies[a:a_end] @ close
            links[a:a_end] += close @ copies[b:b_end]
            i, j = np.nonzero(close)
            forest.link(i + a, j + b)
        elif a == b:
            half = (a + a_end) // 2
            join(a, half, a, half)
            join(a, half, half, a_end)
            join(half, a_end, half, a_end)
        elif a_end - a >= b_end - b:
            join(a, (a + a_end) // 2, b, b_end)
            join((a + a_end) // 2, a_end, b, b_end)
        else:
            join(a, a_end, b, (b + b_end) // 2)
            join(a, a_end, (b + b_end) // 2, b_end)

    cut = int((rows["block"] == rows["a"]).sum())
    if cut == len(x):
        join(0, cut, 0, cut)
    else:
        join(0, cut, cut, len(x))
    some = links > 0
    return pd.DataFrame({"node": node[some], "links": links[some], "root": node[forest.root[some]]})
