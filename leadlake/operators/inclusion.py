"""Which columns of a warehouse refer to which others, found from their values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def find_relationships(tables: dict[str, DataFrame], least: float = 0.95) -> DataFrame:
    """All pairs of 64-bit columns of which one holds at least ``least`` of the other's rows.

    Every table is read once and reduced to its distinct values per column. These are grouped by value, which gives the
    set of columns that hold it; there are few different sets, and all pairs are counted from these. One row per pair:
    the child (``tabela``, ``coluna``) and parent, the child's rows (``linhas``) and those found in the parent
    (``encontradas``), the parent's distinct values (``valores_pai``) and those that the child uses (``usados``).
    Nulls match nothing.
    """
    names = [(t, f.name) for t, df in tables.items() for f in df.schema if isinstance(f.dataType, LongType)]
    cells = []
    for table, df in tables.items():
        own = [F.struct(F.lit(k).alias("c"), F.col(c).alias("v")) for k, (t, c) in enumerate(names) if t == table]
        if own:
            cells.append(df.select(F.inline(F.array(*own))).where("v is not null").groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    values = reduce(DataFrame.unionByName, cells)
    # At most one entry for each column.
    holders = values.groupBy("v").agg(F.array_sort(F.collect_list(F.struct("c", "n"))).alias("held"))
    sets = holders.select(F.col("held.c").alias("all"), F.inline("held")).groupBy("all", "c").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    both = sets.select("c", F.explode("all").alias("p"), "rows", "values").groupBy("c", "p").agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"))
    whole = both.where("c = p")
    child = whole.select("c", F.col("rows").alias("linhas"))
    parent = whole.select("p", F.col("values").alias("valores_pai"))
    label = lambda k, part: F.element_at(F.array(*[F.lit(n[part]) for n in names]), F.col(k) + 1)
    return both.where("c <> p").join(child, "c").join(parent, "p").where(F.col("rows") >= least * F.col("linhas")).select(
        label("c", 0).alias("tabela"), label("c", 1).alias("coluna"), label("p", 0).alias("tabela_pai"), label("p", 1).alias("coluna_pai"),
        "linhas", F.col("rows").alias("encontradas"), "valores_pai", F.col("values").alias("usados"))
