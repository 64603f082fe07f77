"""Running counts of classified CRM actions per day while the activity log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.patterns import classify_by_patterns
from leadlake.streaming.common import file_stream, latest_rows, run_available, write_batch_version

COLUMNS = ["day", "id_acao", "actions"]


def stream_log_action_counts(spark: SparkSession, source: str, schema: str, rules: list[tuple[int, str, str]],
                             out_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count distinct log rows per day and first-matching action, however late or repeated rows arrive.

    Repeated rows are dropped by log id across the whole stream (the de-duplication state keeps every
    id seen, so a copy arriving much later still counts once; use the RocksDB state store at scale).
    Late rows count in their own day because the day is a grouping key, not an event-time window.
    """
    log = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    unique = log.dropDuplicates(["id"])
    classified = classify_by_patterns(unique, "acao", rules, first_match=True)
    counts = classified.groupBy(F.to_date("data").alias("day"), "id_acao").agg(F.count(F.lit(1)).alias("actions"))
    changes = f"{out_root}/changes"
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: write_batch_version(df, changes, batch_id))
         .trigger(availableNow=True).start())
    run_available(q)
    return latest_rows(spark, changes, ["day", "id_acao"], COLUMNS, counts.schema)
