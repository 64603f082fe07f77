"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COL = "batch_id"


def file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of files landing under ``path`` (a folder or glob), read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_version(df: DataFrame, root: str, batch_id: int, extra_partitions: tuple = ()) -> None:
    """Write one micro-batch's rows as its own partition of a change log (idempotent on replay)."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL, *extra_partitions).parquet(root)


def latest_rows(spark: SparkSession, root: str, key: list[str], columns: list[str], schema: StructType) -> DataFrame:
    """From a change log, the rows of the newest batch that wrote each key (one or more rows per key).

    The newest batch per key is a grouped maximum (reduced map-side) joined back on the key and batch,
    so a key with many rows is never gathered into one window partition. NULL keys match NULL keys.
    ``schema`` is that of the written rows, so that a log without any rows can be read, too.
    """
    log = spark.read.schema(StructType(schema.fields).add(BATCH_COL, LongType())).parquet(root)
    newest = log.groupBy(*[F.col(k).alias(f"_n_{k}") for k in key]).agg(F.max(BATCH_COL).alias("_newest"))
    cond = F.col(BATCH_COL) == F.col("_newest")
    for k in key:
        cond = cond & log[k].eqNullSafe(newest[f"_n_{k}"])
    return log.join(newest, cond, "left_semi").select(*columns)
