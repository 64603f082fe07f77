"""Lead identity: leads that are the same person, linked by phone, tax id or e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.graph import component_labels, star_edges
from leadlake.plans.sales import is_placeholder_phone


def identity_keys(leads: DataFrame) -> DataFrame:
    """Normalised link keys per lead; unusable values become NULL and link nothing.

    Phone: exact text, not empty and not all zeros. Tax id: digits only, when exactly 11 remain.
    E-mail: lower-cased and trimmed, when not empty.
    """
    cpf = F.regexp_replace(F.col("cpf"), r"[^0-9]", "")
    email = F.trim(F.lower(F.col("email")))
    return leads.select(
        "id",
        F.when(~is_placeholder_phone(F.col("telefone1")), F.col("telefone1")).alias("k_phone"),
        F.when(F.length(cpf) == 11, cpf).alias("k_cpf"),
        F.when(email != "", email).alias("k_email"),
    )


def lead_identity_clusters(tb_crm_clientes: DataFrame) -> DataFrame:
    """One row per lead: its cluster (least lead id of its connected component) and the cluster size."""
    keys = identity_keys(tb_crm_clientes.where(F.col("id").isNotNull()))
    edges = star_edges(keys, "id", ["k_phone", "k_cpf", "k_email"])
    # Only linked leads take part in the rounds; every other lead is its own cluster of one.
    labels = component_labels(edges)
    sizes = labels.groupBy(F.col("label").alias("_c")).agg(F.count(F.lit(1)).alias("_size"))
    linked_rows = labels.join(sizes, F.col("label") == F.col("_c")).select(
        F.col("id").alias("_l_id"), F.col("label").alias("_label"), "_size")
    everyone = keys.select("id").distinct()
    out = everyone.join(linked_rows, F.col("id") == F.col("_l_id"), "left")
    return out.select("id", F.coalesce("_label", "id").alias("cluster_id"),
                      F.coalesce("_size", F.lit(1).cast("bigint")).alias("cluster_size"))
