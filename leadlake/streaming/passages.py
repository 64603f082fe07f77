"""Funnel passages maintained while the activity log streams in with late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.constants import BUSINESS, Business
from leadlake.plans.funnel import PASSAGE_COLUMNS, dated_actions, lead_passages
from leadlake.session import STATE_ON_DISK, materialize, setting
from leadlake.streaming.common import file_stream, latest_rows, run_available, write_batch_version

PASSAGE_SCHEMA = ("id_crm_cliente bigint, acao_entrada string, data_entrada timestamp_ntz, data_saida timestamp_ntz, "
                  "ordem_passagem int, status string, chave_unica string")


def stream_lead_passages(spark: SparkSession, source: str, schema: str, rules: list[tuple[int, str, str]],
                         out_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         business: Business = BUSINESS) -> DataFrame:
    """Keep ``lead_passages`` current: every micro-batch restates the passages of the leads it touches.

    A late row can renumber or re-close earlier passages of its lead, so a lead's funnel actions are kept as
    state, a few dozen bytes each. A batch reads its new files and the state of its leads, never older files,
    however long the history is. The restated passages go to a change log, from which a reader takes the newest
    version of each lead. State and progress lie in the checkpoint, so the stream goes on after a stop anywhere;
    a batch that runs again overwrites its own part of the change log.

    The state is the set of a lead's actions, kept by a grouped aggregate, so that repeated rows add nothing to it. One
    task handles the actions that a lead has, which are far fewer than the pairs of entries and exits that make its
    passages.
    """
    changes = f"{out_root}/passages"

    def restate(touched: DataFrame, batch_id: int) -> None:
        # The passages read their input twice: it is written first, so that the state is read and updated only once.
        actions = materialize(touched.select("id_crm_cliente", F.inline("actions")).dropDuplicates())
        write_batch_version(lead_passages(actions, business), changes, batch_id)

    stream = dated_actions(file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger), rules, business)
    known = stream.groupBy("id_crm_cliente").agg(
        F.collect_set(F.struct("id", "data", "id_acao", "descricao_acao")).alias("actions"))
    with setting(spark, *next(iter(STATE_ON_DISK.items()))):
        run_available(known.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                      .foreachBatch(restate).trigger(availableNow=True).start())
    return latest_rows(spark, changes, ["id_crm_cliente"], PASSAGE_COLUMNS, StructType.fromDDL(PASSAGE_SCHEMA))
