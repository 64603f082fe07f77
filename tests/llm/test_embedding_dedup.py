"""Linked vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from leadlake.llm import embedding_dedup
from leadlake.llm.embedding_dedup import near_duplicate_vectors


def all_pairs(rows, cosine):
    """Number of links and least reachable id of every row."""
    good = lambda v: v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    x = {i: np.array(v, float) / np.linalg.norm(v) for i, v, g in rows if g is not None and good(v)}
    group = {i: g for i, v, g in rows}
    near = {i: [j for j in x if j != i and group[i] == group[j] and len(x[i]) == len(x[j]) and x[i] @ x[j] >= cosine] for i in x}
    out = {}
    for i in sorted(group):
        if i not in out:
            seen, todo = {i}, [i]
            while todo:
                for j in near.get(todo.pop(), []):
                    if j not in seen:
                        seen.add(j)
                        todo.append(j)
            out.update({j: i for j in seen})
    return {i: (len(near.get(i, [])), out[i]) for i in group}


@pytest.mark.parametrize("block", [16, 1024])
def test_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 8)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * rng.choice([0.05, 0.15, 0.3]) for c in centres for _ in range(25)]
    vectors += [vectors[5]] * 40 + [vectors[7] * 3, *rng.normal(size=(50, 16))]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [None, 1.0], 1), (n + 3, [float("nan")] * 16, 1), (n + 4, [1.0, 2.0], 0),
             (n + 5, [2.0, 4.1], 0), (n + 6, rows[0][1], None), (n + 7, [], 0), (n + 8, [float("inf"), 1.0], 0), (n + 9, [3.0], 2)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, node int, block int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table.repartition(3)).collect()}
    want = all_pairs(rows, 0.98)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert sum(n for n, _ in want.values()) > 500
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_only_parallel_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)], 0) for i in range(300)]
    rows += [(300 + i, [4 * x for x in rows[i][1]], 0) for i in range(100)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cosine=1 - 1e-15).collect()}
    assert all((r.n_links, r.component_id) == ((1, i % 300) if i % 300 < 100 else (0, i)) for i, r in got.items())
    assert near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cosine=1.0).count() == 400
