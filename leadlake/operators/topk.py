"""Top-1 per key as grouped maxima and minima of structs (reduced map-side, never a window)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str], order: list[str],
                   prefix: str = "") -> DataFrame:
    """For each key, the values of the row that is greatest by ``order`` (NULL order values count lowest).

    Expressed as a grouped ``max`` of a struct: the aggregation is partial on the map side, so a key
    holding a large share of the rows is reduced before the shuffle instead of landing in one task.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    return agg.select(*keys, *[F.col(f"_top._v_{c}").alias(prefix + c) for c in value_cols])


def earliest_per_key(df: DataFrame, keys: list[str], value_cols: list[str], order: list[str],
                     prefix: str = "") -> DataFrame:
    """For each key, the values of the least row by ``order``; NULL order values count highest."""
    ordered = []
    for c in order:
        ordered += [F.col(c).isNull(), F.col(c)]
    packed = F.struct(*[x.alias(f"_o{i}") for i, x in enumerate(ordered)],
                      *[F.col(c).alias(f"_v_{c}") for c in value_cols])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_top"))
    return agg.select(*keys, *[F.col(f"_top._v_{c}").alias(prefix + c) for c in value_cols])
