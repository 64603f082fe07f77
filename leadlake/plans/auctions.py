"""Lead exchange: auction outcomes and bid volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business

AUCTION_OUTCOME_COLUMNS = [
    "id_lance_grupo", "valor_arremate", "data_arremate", "telefone", "origem_lead", "id_status", "score", "id_crm",
    "id_lances", "valor_base", "data_entrada", "cidade", "nome_cliente", "uf", "tag", "valor_oferta",
    "total_lances", "id_usuario", "lead_arrematado", "id_sede",
]


def bid_volume(bids: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Bids and winning bids per referenced auction id; ``total_lances`` is bids x max(1, winners)."""
    win = F.col("id_status") == F.lit(rules.winning_bid_status)
    agg = bids.where(F.col("id_lance").isNotNull()).groupBy("id_lance").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(win).alias("winners"))
    return agg.select(
        "id_lance", "bids", "winners",
        (F.col("bids") * F.greatest(F.lit(1).cast("bigint"), F.col("winners"))).alias("total_lances"))


def auction_outcomes(auctions: DataFrame, listings: DataFrame, bids: DataFrame, tb_usuarios: DataFrame,
                     tb_funcao: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Each auction x each of its listings x each winning bid, with bid volume and buying branch.

    A winner is any bid with the winning status, not the highest bid; an auction with two winners gives
    two rows, each with the bid count multiplied by two. A missing winner or winning user stands in as
    the auction robot, which maps to the franchisor's branch.
    """
    a = auctions.select(
        F.col("id").alias("id_lance_grupo"), F.col("valor").alias("valor_arremate"),
        F.col("timeout").alias("data_arremate"), "telefone", F.col("tipo_lead").alias("origem_lead"),
        "id_status", "score", F.col("id_crm_cliente").alias("id_crm"))
    l = listings.select(
        F.col("id_lance_grupo").alias("_l_auction"), F.col("id").alias("id_lances"), "valor_base",
        "data_entrada", "cidade", "nome_cliente", "uf", "tag")
    w = bids.where(F.col("id_status") == F.lit(rules.winning_bid_status)).select(
        F.col("id_lance").alias("_w_auction"), F.col("id_usuario").alias("_w_user"), "valor_oferta")
    v = bid_volume(bids, rules).select(F.col("id_lance").alias("_v_auction"), "total_lances")
    roles = tb_usuarios.select(F.col("id").alias("_u_id"), "id_grupo").join(
        tb_funcao.select(F.col("id").alias("_role"), F.col("id_sede").alias("_u_branch")),
        F.col("id_grupo") == F.col("_role"), "inner").select("_u_id", "_u_branch")
    joined = (
        a.join(l, F.col("id_lance_grupo") == F.col("_l_auction"), "left")
        .join(w, F.col("id_lance_grupo") == F.col("_w_auction"), "left")
        .join(v, F.col("id_lance_grupo") == F.col("_v_auction"), "left")
        .withColumn("id_usuario", F.coalesce(F.col("_w_user"), F.lit(rules.auction_house_user).cast("bigint")))
        .join(roles, F.col("id_usuario") == F.col("_u_id"), "left")
    )
    house = F.col("id_usuario") == F.lit(rules.auction_house_user)
    return joined.select(
        *AUCTION_OUTCOME_COLUMNS[:-2],
        F.col("valor_oferta").isNotNull().alias("lead_arrematado"),
        F.when(house, F.lit(rules.auction_house_branch).cast("bigint")).otherwise(F.col("_u_branch")).alias("id_sede"),
    )
