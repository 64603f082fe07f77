"""Scans along an order, against a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadlake.operators.ordered import carried, in_slices, nearest_before, running


@pytest.mark.parametrize("slices", [None, 1, 9])
def test_nearest_before(spark, slices):
    rnd = random.Random(3)
    # Most rows share one key; every third row has a value.
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), rnd.randint(0, 20), i, i if i % 3 == 0 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t int, i int, v int")
    for descending in (False, True):
        order = [F.col("t").desc() if descending else F.col("t"), F.col("i")]
        want, last = {}, {}
        for k, t, i, v in sorted((r for r in rows if r[0]), key=lambda r: (-r[1] if descending else r[1], r[2])):
            want[i] = last.get(k)
            last[k] = v if v is not None else last.get(k)
        got = nearest_before(df, "k", order, F.col("v"), "before", slices)
        assert got.columns == ["k", "t", "i", "v", "before"]
        assert {r.i: r.before for r in got.collect()} == want


@pytest.mark.parametrize("slices", [1, 9])
def test_running_totals_and_later_values(spark, slices):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 1, 1, 2, None]), i, rnd.choice([None, 1, 2, 5])) for i in range(400)]
    order = [F.col("i")]
    cut = in_slices(spark.createDataFrame(rows, "k long, i int, v int"), [F.col("k"), *order], slices)
    got = {r.i: (r.total, r.most) for r in running(cut, "k", order, {"total": F.col("v")}, {"most": F.col("v")}).collect()}
    later = {r.i: r.after for r in carried(cut.where("k is not null"), "k", order, {"after": F.col("v")}, backwards=True).collect()}
    for k, i, _ in rows:
        upto = [v for k2, i2, v in rows if k2 == k and i2 <= i and v is not None]
        assert got[i] == ((sum(upto), max(upto)) if upto else (None, None))
        if k is not None:
            assert later[i] == next((v for k2, i2, v in rows if k2 == k and i2 > i and v is not None), None)
