"""Publishing results: temporary views, versioned catalog tables and relational warehouses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.sources.jdbc import read_in_parts


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_file_view(spark: SparkSession, name: str, path: str, columns: list[str]) -> DataFrame:
    """Expose SQL expressions over a Parquet table's files under ``name``.

    The view holds the query's text, not a resolved plan, so every read finds the files that are there then.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} AS SELECT {', '.join(columns)} FROM parquet.{_quote(path)}")
    return spark.sql(f"SELECT * FROM {_quote(name)}")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new immutable Parquet version under ``root/name`` and return its path."""
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_table(df: DataFrame, name: str, layer: str | None = None, root: str | None = None,
                  buckets: tuple[str, int] | None = None) -> DataFrame:
    """Replace the table ``<layer lower-cased>.<name>`` (or ``name`` in the default schema) with ``df``.

    The rows are first written as a new version folder; only then does the catalog entry switch to it,
    so a failed write leaves the previous version readable. Earlier versions are left for a retention
    job to remove.

    ``buckets`` names a column and a number: the table is laid out by the hash of that column, and tables with equal
    buckets are joined on it, or grouped by it, without moving rows.
    """
    spark = df.sparkSession
    db = layer.lower() if layer else None
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}")
    full, passing = (f"{_quote(db)}.{_quote(n)}" if db else _quote(n) for n in (name, f"{name}_new"))
    spark.sql(f"DROP TABLE IF EXISTS {passing}")
    folder = f"{root.rstrip('/')}/{db or 'default'}"
    if buckets:
        column, number = buckets
        path = f"{folder}/{name}/v-{uuid.uuid4().hex}"
        # Rows of one bucket meet in one task, but for buckets too large for that.
        df.hint("rebalance", number, column).write.bucketBy(number, column).sortBy(column).option("path", path).saveAsTable(passing)
    else:
        path = write_version(df, folder, name)
        spark.sql(f"CREATE TABLE {passing} USING parquet LOCATION '{path}'")
    # Both tables only point to their files.
    if spark.catalog.tableExists(full) and _layout(spark, full) == _layout(spark, passing):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
        spark.sql(f"DROP TABLE {passing}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"ALTER TABLE {passing} RENAME TO {full}")
    return spark.table(full)


def in_written_order(table: DataFrame) -> DataFrame:
    """A table's rows in the order in which they were written.

    Spark reads large files first, so a sorted result doesn't come back sorted by itself.
    """
    place = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    return table.select("*", *[c.alias(name) for name, c in place.items()]).orderBy(*place).drop(*place)


def _layout(spark: SparkSession, table: str) -> tuple:
    """Columns and buckets of a table."""
    told = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    return spark.table(table).schema.simpleString(), told.get("Num Buckets"), told.get("Bucket Columns")


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 column_types: dict | None = None, connections: int | None = None, split_col: str | None = None) -> DataFrame:
    """Replace a warehouse table over JDBC with ``df`` and return the table read back with ``df``'s types.

    ``column_types`` overrides the database column types (for example a narrower DECIMAL precision where
    the database caps it) so values and scales survive the round trip. ``connections`` bounds how many tasks
    write at once; the work before the write keeps its own parallelism. With ``split_col``, an integer column,
    the table is read back by as many tasks (8 without a bound).
    """
    props = dict(properties or {})
    w = (df.repartition(connections) if connections else df).write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    if column_types:
        w = w.option("createTableColumnTypes", ", ".join(f"{k} {v}" for k, v in column_types.items()))
    w.options(**props).save()
    spark = df.sparkSession
    if split_col:
        name = next(c for c in spark.read.jdbc(url, table, properties=props).columns if c.lower() == split_col.lower())
        got = read_in_parts(spark, url, table, name, connections or 8, props)
    else:
        got = spark.read.option("preferTimestampNTZ", True).jdbc(url, table, properties=props)
    by_lower = {c.lower(): c for c in got.columns}
    return got.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in df.schema.fields])
