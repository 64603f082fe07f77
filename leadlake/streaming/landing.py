"""Landing an event stream in the raw layer with exactly-once file output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.streaming.common import file_stream, run_available


def ingest_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every row arriving under ``source`` to the Parquet table at ``target`` and return it.

    The file sink commits each micro-batch in its metadata log together with the checkpoint, so a
    restart resumes after the last committed batch: nothing is lost and nothing lands twice. Rows are
    landed unchanged, repeats and late rows included.
    """
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(target)
