from fractions import Fraction

import numpy as np
import pytest

from leadlake.llm.whitening import _whitened_batches, eigen, whiten


def table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "w") for k, v in vectors],
                                 "vec_id long, embedding array<float>, whitened string").repartition(3)


def test_components_match_a_direct_decomposition(spark):
    rnd = np.random.default_rng(3)
    vectors = [(k, v) for k, v in enumerate((rnd.normal(size=(300, 20)) * np.linspace(0.5, 2, 20)).astype(np.float32))]
    vectors += [(1000 + k, vectors[0][1]) for k in range(50)]  # copies count once
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [float("nan")] * 20), (2004, [float("inf")] + [0] * 19), (2005, [1.0] * 3)]
    rows = whiten(table(spark, vectors + odd), components=16).collect()
    assert len(rows) == 350 * 16 and {r.n for r in rows} == {300}
    x = np.floor(64 * np.array([v for _, v in vectors[:300]], dtype=float)) + 1_000_000
    value, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    value, axes = value[::-1], axes[:, ::-1]
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(value)
    got = np.zeros((300, 16))
    for r in rows:
        assert r.explained == pytest.approx(value[r.component - 1] / value.sum(), rel=1e-9) and r.identity_error < 1e-9
        if r.vec_id < 300:
            got[r.vec_id, r.component - 1] = r.whitened
    sign = np.sign((got * want[:, :16]).sum(axis=0))
    assert np.abs(got * sign - want[:, :16]).max() < 1e-8
    whole, total = x.astype(int).tolist(), x.astype(int).sum(axis=0).tolist()
    exact = {k: sum((300 * a - s) ** 2 for a, s in zip(v, total)) for k, v in enumerate(whole)}
    assert all(r.deviation == exact[r.vec_id] for r in rows if r.vec_id < 300)


def test_few_and_equal_vectors(spark):
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(1, [1.0])]).limit(0)).count() == 0
    same = whiten(table(spark, [(1, [1, 2, 3]), (2, [1, 2, 3])])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [(k, 1, 0, None, None) for k in (1, 2, 3)] * 2
    two = whiten(table(spark, [(1, [0, 0]), (None, [1, 0])])).collect()
    assert sorted((r.component, r.whitened and abs(r.whitened), r.explained) for r in two if r.component == 1) == [(1, 1.0, 1.0)] * 2
    assert all(r.whitened is None and r.explained == 0 for r in two if r.component == 2)


@pytest.mark.parametrize("gap", [1e-3, 1e-9, 1e-13, 0.0])
def test_clustered_eigenvalues(gap):
    rnd = np.random.default_rng(1)
    axes = np.linalg.qr(rnd.normal(size=(40, 40)))[0]
    value = np.sort(np.concatenate([np.linspace(1, 2, 25), 3 + gap * np.arange(10), [5.0] * 5]))[::-1]
    matrix = (axes * value) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, x = eigen(matrix)
    assert np.abs(found - value).max() < 1e-13
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-15 * 4
    assert np.abs(x.T @ matrix @ x - np.diag(found)).max() < 1e-14 * 5


def test_distances_beyond_64_bits_are_exact():
    import pyarrow as pa
    n, x, total = 10 ** 11, np.array([[1_000_064, 1_000_000]], dtype="<i8"), np.array([10 ** 17 + 12345, 10 ** 17 - 5])
    batch = pa.record_batch([pa.array([7]), pa.array([x.tobytes()], pa.binary())], names=["id", "x"])
    out = next(_whitened_batches([batch], n, total, np.eye(2), np.array([0.5, 0.5]), 0.0))
    want = sum((Fraction(n) * int(a) - int(s)) ** 2 for a, s in zip(x[0], total))
    assert [int(d) for d in out.column("deviation").to_pylist()] == [want, want]
