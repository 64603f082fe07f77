"""Scans along an order within each key that don't need all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.session import materialize

SLICE = "_slice"


def in_slices(rows: DataFrame, order: list[Column], slices: int | None = None) -> DataFrame:
    """``rows`` cut along ``order`` into slices of about equal size, with the slice's number in ``_slice``.

    ``order`` starts with the key and should tell all rows apart: then a key with many rows spreads over
    several slices, even if all of them have the same time. The rows are written once, so that every later
    step sees the same slices. ``slices`` fixes their number; else the session's shuffle settings do.
    """
    number = [slices] if slices else []
    return materialize(rows.repartitionByRange(*number, *order).withColumn(SLICE, F.spark_partition_id()))


def nearest_before(rows: DataFrame, key: str, order: list[Column], value: Column, name: str,
                   slices: int | None = None) -> DataFrame:
    """``rows`` with the ``value`` of the nearest row before each one in its key that has a value.

    ``order`` should tell the rows of a key apart. Rows with a null key are left out.
    """
    cut = in_slices(rows.where(F.col(key).isNotNull()), [F.col(key), *order], slices)
    return carried(cut, key, order, {name: value}).select(*rows.columns, name)


def carried(cut: DataFrame, key: str, order: list[Column], values: dict[str, Column], backwards: bool = False) -> DataFrame:
    """``cut`` with a column for each of ``values``: that of the nearest row before each one in its key that has it.

    ``cut`` comes from :func:`in_slices` along the key and ``order``, and has no null keys. With ``backwards`` the rows
    after each one count. Windows run within (key, slice); the last value of each slice is carried on to the later
    slices of its key.
    """
    local_order = [c.desc() for c in order] if backwards else order
    slice_order = F.col("_at").desc() if backwards else F.col("_at")
    local = Window.partitionBy(key, SLICE).orderBy(*local_order)
    own = {f"_value{i}": v for i, v in enumerate(values.values())}
    rows = cut.withColumns(own)
    seen = rows.withColumns({
        **{f"_near{i}": F.last(v, ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, -1)) for i, v in enumerate(own)},
        "_place": F.row_number().over(local)})
    ends = seen.groupBy(F.col(key).alias("_key"), F.col(SLICE).alias("_at")).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_place"))).alias(f"_end{i}") for i, v in enumerate(own)])
    earlier = Window.partitionBy("_key").orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_key", "_at", *[F.last(f"_end{i}", ignorenulls=True).over(earlier).alias(f"_carried{i}") for i in range(len(own))])
    return seen.join(carry, (F.col(key) == F.col("_key")) & (F.col(SLICE) == F.col("_at"))).select(
        *cut.columns, *[F.coalesce(f"_near{i}", f"_carried{i}").alias(name) for i, name in enumerate(values)])


def running(cut: DataFrame, key: str, order: list[Column], sums: dict[str, Column], maxima: dict[str, Column]) -> DataFrame:
    """``cut`` with running sums and maxima over the rows of each key up to each one, in new columns.

    ``cut`` comes from :func:`in_slices` along the key and ``order``; null keys are one key. As in :func:`carried`, windows
    run within slices, and the totals of earlier slices are added. Nulls don't count; without other values the result is null.
    """
    so_far = Window.partitionBy(key, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    each = {**{n: (F.sum, c) for n, c in sums.items()}, **{n: (F.max, c) for n, c in maxima.items()}}
    ends = cut.groupBy(F.col(key).alias("_key"), F.col(SLICE).alias("_at")).agg(*[f(c).alias(f"_carry_{n}") for n, (f, c) in each.items()])
    carry = ends.select("_key", "_at", *[f(f"_carry_{n}").over(earlier).alias(f"_carry_{n}") for n, (f, _) in each.items()])
    local = cut.select("*", *[f(c).over(so_far).alias(n) for n, (f, c) in each.items()])
    joined = local.join(carry, F.col(key).eqNullSafe(F.col("_key")) & (F.col(SLICE) == F.col("_at")))
    total = lambda n: F.coalesce(F.col(n) + F.col(f"_carry_{n}"), n, f"_carry_{n}") if n in sums else F.greatest(n, f"_carry_{n}")
    return joined.select(*cut.columns, *[total(n).alias(n) for n in each])
