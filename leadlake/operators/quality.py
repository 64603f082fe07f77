"""Declared data tests: a check passes when it returns no rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str, count_col: str = "n_records") -> DataFrame:
    """Non-NULL values that occur in more than one row, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL, all columns unchanged."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent key (repeated child rows stay repeated)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], unique: list[tuple[str, str]],
                   not_null: list[tuple[str, str]], relationships: list[tuple[str, str, str, str]]) -> DataFrame:
    """Run a suite of checks; one row per check with its failure count.

    Not-null checks of one table share a single conditional aggregate, so each table is scanned once
    for them. A failing check never stops the suite. A check of a table or column that is not there keeps
    its row, with a null count.
    """
    there = lambda table, col: table in tables and col in tables[table].columns
    parts: list[DataFrame] = []
    absent: list[tuple[str, str, str]] = []
    by_table: dict[str, list[str]] = {}
    for table, col in not_null:
        if there(table, col):
            by_table.setdefault(table, []).append(col)
        else:
            absent.append(("not_null", table, col))
    for table, cols in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(
            "'not_null' AS check_name", f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, failures)"))

    def count(name: str, table: str, col: str, failing: DataFrame) -> None:
        parts.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "failures"))

    for table, col in unique:
        if there(table, col):
            count("unique", table, col, check_unique(tables[table], col))
        else:
            absent.append(("unique", table, col))
    for child, col, parent, field in relationships:
        if there(child, col) and there(parent, field):
            count("relationships", child, col, check_relationship(tables[child].select(col), col, tables[parent], field))
        else:
            absent.append(("relationships", child, col))
    not_run = spark.createDataFrame([(*check, None) for check in absent],
                                    "check_name string, table_name string, column_name string, failures bigint")
    return reduce(lambda a, b: a.unionByName(b), parts, not_run)
