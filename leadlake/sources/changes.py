"""Incremental syncs: applying change batches and upserting recomputed rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_changes(current: DataFrame, changes: DataFrame, key: list[str], cursor: str,
                  deleted: Column) -> DataFrame:
    """The new snapshot after a change batch: per key the version with the greatest cursor wins.

    A NULL cursor is the oldest; on a tie the batch row beats the snapshot row. Keys whose winning version
    is a delete (``deleted`` evaluated on batch rows) are removed. Applying the same batch again gives the
    same snapshot. The winner is chosen by a grouped maximum, reduced map-side per key.
    """
    cols = current.columns
    cur = current.select(*cols, F.lit(0).alias("_src"), F.lit(False).alias("_del"))
    chg = changes.select(*cols, F.lit(1).alias("_src"), F.coalesce(deleted, F.lit(False)).alias("_del"))
    both = cur.unionByName(chg)
    rank = F.struct(F.col(cursor).isNotNull().alias("_has"), F.col(cursor).alias("_cur"), F.col("_src"))
    payload = [c for c in cols if c not in key]
    best = both.groupBy(*key).agg(F.max(F.struct(rank.alias("_rank"), F.col("_del"),
                                                 *[F.col(c) for c in payload])).alias("_w"))
    return best.where(~F.col("_w._del")).select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in cols])


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key occurs in the batch, add new keys, keep the rest.

    The result takes the batch's columns; replaying the batch changes nothing. NULL keys match NULL keys.
    """
    new = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    kept = target.join(new, same, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*batch.columns)
