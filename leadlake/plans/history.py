"""Who owned a lead and where it came from, at any time in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.ordered import carried, in_slices, nearest_before
from leadlake.sources.changes import upsert_by_key

FIELDS = ("id_usuario", "id_origem")


def merge_changes(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """All changes known after a batch: one row for each lead, ``field`` and time ``at``, with ``id`` and ``value``.

    Of several changes to one field at one time the one with the highest id counts, so neither the order nor the
    number of deliveries matters.
    """
    both = known.unionByName(batch.select(known.columns)) if known else batch
    return both.groupBy("id_crm_cliente", "field", "at").agg(F.max(F.struct("id", "value")).alias("_last")).select(
        "id_crm_cliente", "field", "at", "_last.id", "_last.value")


def lead_history(changes: DataFrame) -> DataFrame:
    """The periods in which a lead's owner and origin stayed the same, from its changes.

    ``valid_from`` is inclusive, ``valid_to`` exclusive and null for the present period; a field is null before its first
    change. Periods are found along the time line, so a lead with very many changes is spread over several tasks.
    """
    at = [F.col("at")]
    times = changes.where(F.col("id_crm_cliente").isNotNull()).groupBy("id_crm_cliente", "at").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in FIELDS])
    cut = in_slices(times, [F.col("id_crm_cliente"), *at])
    before = carried(cut, "id_crm_cliente", at, {f"_{f}": F.col(f) for f in FIELDS})
    now = {f: F.coalesce(f, f"_{f}") for f in FIELDS}
    changed = ~now["id_usuario"].eqNullSafe(F.col("_id_usuario")) | ~now["id_origem"].eqNullSafe(F.col("_id_origem"))
    periods = before.withColumn("_changed", changed).withColumns(now)
    ends = carried(periods, "id_crm_cliente", at, {"valid_to": F.when(F.col("_changed"), F.col("at"))}, backwards=True)
    return ends.where("_changed").select("id_crm_cliente", *FIELDS, F.col("at").alias("valid_from"), "valid_to")


def apply_history(history: DataFrame | None, changes: DataFrame, batch: DataFrame) -> DataFrame:
    """The history after a batch: the periods of the leads in the batch are rebuilt from all their ``changes``."""
    if history is None:
        return lead_history(changes)
    touched = changes.join(batch.select("id_crm_cliente").distinct(), "id_crm_cliente", "left_semi")
    return upsert_by_key(history, lead_history(touched), ["id_crm_cliente"])


def credited_sale_owner(attributed: DataFrame, listings: DataFrame, auctions: DataFrame, history: DataFrame) -> DataFrame:
    """The owner and origin of the lead behind each credited sale, as they were when it was sold.

    ``listings`` and ``auctions`` are the raw tables that lead from a sale's listing to its lead. Sales without a lead
    or outside its periods have neither.
    """
    lead = listings.select(F.col("id").alias("id_lances"), F.col("id_lance_grupo").alias("_a")).join(
        auctions.select(F.col("id").alias("_a"), "id_crm_cliente"), "_a").drop("_a")
    sold = attributed.join(lead, "id_lances", "left").select("id_processo", "id_crm_cliente", "data_compra", "valor")
    state = F.struct(*FIELDS)
    line = history.select("id_crm_cliente", F.col("valid_from").alias("at"), state.alias("state")).unionByName(
        sold.select("id_crm_cliente", F.col("data_compra").alias("at"), F.struct("id_processo", "data_compra", "valor").alias("sale")),
        allowMissingColumns=True)
    order = [F.col("at"), F.col("sale").isNotNull(), F.col("sale.id_processo")]
    known = nearest_before(line, "id_crm_cliente", order, F.col("state"), "owner").where("sale is not null")
    columns = ["id_processo", "id_crm_cliente", "data_compra", "valor", *FIELDS]
    return known.select("id_crm_cliente", "sale.*", "owner.*").select(columns).unionByName(
        sold.where("id_crm_cliente is null").withColumns({f: F.lit(None).cast("long") for f in FIELDS}).select(columns))
