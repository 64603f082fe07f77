"""Each case's first direct paid transaction, kept current as transactions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.streaming.common import file_stream, latest_rows, run_available, write_batch_version

COLUMNS = ["id_processo", "data_primeiro_pagamento", "n_pagamentos"]


def first_payments_aggregate(transactions: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Per case, the earliest time and number of its directly paid transactions (order-independent)."""
    paid = transactions.where((F.col("status") == rules.paid_status) & F.col("id_processo").isNotNull())
    return paid.groupBy("id_processo").agg(
        F.min("data_criacao_transacao").alias("data_primeiro_pagamento"),
        F.count(F.lit(1)).alias("n_pagamentos"))


def stream_first_payments(spark: SparkSession, source: str, schema: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, rules: Business = BUSINESS) -> DataFrame:
    """Run the stream over everything available and return the current result.

    The aggregation state lives in the checkpoint; each micro-batch emits only the cases it changed
    (update mode), written as that batch's partition of a change log.
    """
    agg = first_payments_aggregate(file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger),
                                   rules)
    changes = f"{out_root}/changes"
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: write_batch_version(df, changes, batch_id))
         .trigger(availableNow=True).start())
    run_available(q)
    return latest_rows(spark, changes, ["id_processo"], COLUMNS, agg.schema)
