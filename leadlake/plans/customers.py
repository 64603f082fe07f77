"""Reports on leads and customers across all marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lead_overview(leads: DataFrame, outcomes: DataFrame, passages: DataFrame, disputed: DataFrame, attributed: DataFrame) -> DataFrame:
    """Everything known about a lead in one row: auctions, first-exit passages, dispute and credited sales.

    Every mart is reduced to one row for each lead before it is joined, so no lead repeats.
    """
    key = "id_crm_cliente"
    won = F.when(F.col("lead_arrematado"), F.col("id_lance_grupo"))
    auctions = outcomes.groupBy(F.col("id_crm").alias(key), "id_lance_grupo").agg(F.count(won).alias("_won")).groupBy(key).agg(
        F.count("id_lance_grupo").alias("leiloes"), F.count_if(F.col("_won") > 0).alias("arrematados"))
    funnel = passages.groupBy(key).agg(F.count(F.lit(1)).alias("passagens"), F.max_by("status", "ordem_passagem").alias("ultimo_status"))
    disputes = disputed.select(F.col("id_lead").alias(key), F.lit(True).alias("contestado")).distinct()
    lead_of = outcomes.where("id_lances is not null").select("id_lances", F.col("id_crm").alias(key)).distinct()
    sales = attributed.join(lead_of, "id_lances").groupBy(key).agg(
        F.count(F.lit(1)).alias("vendas"), F.sum("valor").cast("decimal(38,8)").alias("valor_total"))
    out = leads.select(key, "nome", "id_origem")
    for part in (auctions, funnel, disputes, sales):
        out = out.join(part, key, "left")
    return out.fillna(0, ["leiloes", "arrematados", "passagens", "vendas"]).fillna(False, ["contestado"]).select(
        key, "nome", "id_origem", "leiloes", "arrematados", "passagens", "ultimo_status", "contestado", "vendas", "valor_total")


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """How many customers buy again and what they spend, by the month of their first purchase.

    Sales are counted per customer and month first, so customers are compared with their cohort and not with each other.
    """
    month = F.trunc("data_compra", "month")
    bought = sales.where("id_cliente is not null and data_compra is not null").groupBy("id_cliente", month.alias("mes")).agg(
        F.count(F.lit(1)).alias("vendas"), F.sum("valor").alias("valor"))
    first = bought.groupBy("id_cliente").agg(F.min("mes").alias("coorte"))
    size = first.groupBy("coorte").agg(F.count(F.lit(1)).alias("clientes_coorte"))
    months = F.months_between("mes", "coorte").cast("int")
    return bought.join(first, "id_cliente").groupBy("coorte", months.alias("meses")).agg(
        F.count(F.lit(1)).alias("clientes"), F.sum("vendas").alias("vendas"), F.sum("valor").cast("decimal(38,8)").alias("valor_total")
    ).join(size, "coorte").select("coorte", "meses", "clientes_coorte", "clientes", "vendas", "valor_total")
