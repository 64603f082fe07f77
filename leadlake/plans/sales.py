"""Sales: recognised sales per case and their attribution to auctioned leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.functions.text import decode_sex, integer_text_to_long, keep_integer_text
from leadlake.operators.ordered import nearest_before

SALE_COLUMNS = ["id_processo", "id_cliente", "id_servico", "id_usuario_cadastro", "id_sede", "data_compra",
                "id_origem", "valor"]
ATTRIBUTED_COLUMNS = ["id_processo", "id_cliente", "data_arremate", "data_compra", "id_lances", "sede_venda",
                      "sede_arremate", "valor", "telefone1"]


def recognized_sales(cases: DataFrame, branches: DataFrame, first_paid: DataFrame,
                     rules: Business = BUSINESS) -> DataFrame:
    """One sale per case under either business model, in a single pass over the cases.

    Old model (dated at registration): the branch runs the registration model, or had not yet changed
    model on the registration day; cancelled or status-less cases and the franchisor's branch excluded.
    New model (dated at the first paid transaction): the branch runs a known model other than the
    registration model; nothing excluded. A case qualifying both ways keeps the earlier date.
    """
    b = branches.select(F.col("id").alias("_branch"), "id_modelo", "data_mudanca_modelo")
    paid = first_paid.select(F.col("id_processo").alias("_paid_case"), "data_primeiro_pagamento")
    c = (
        cases.join(b, F.col("id_sede_cadastro") == F.col("_branch"), "inner")
        .join(paid, F.col("id") == F.col("_paid_case"), "left")
    )
    old_model = (
        ((F.col("id_modelo") == rules.registration_model)
         | (F.col("data_mudanca_modelo").isNotNull()
            & (F.to_date("data_cadastro") <= F.col("data_mudanca_modelo"))))
        & F.col("status").isNotNull() & ~F.col("status").isin(*rules.cancelled_statuses)
        & (F.col("id_sede_cadastro") != rules.franchisor_branch)
    )
    new_model = (
        F.col("id_modelo").isNotNull() & (F.col("id_modelo") != rules.registration_model)
        & F.col("_paid_case").isNotNull()
    )
    old_date = F.when(old_model, F.col("data_cadastro"))
    new_date = F.when(new_model, F.col("data_primeiro_pagamento"))
    sold = c.where(F.coalesce(old_model, F.lit(False)) | F.coalesce(new_model, F.lit(False)))
    return sold.select(
        F.col("id").alias("id_processo"), "id_cliente", "id_servico", "id_usuario_cadastro",
        F.col("id_sede_cadastro").alias("id_sede"),
        F.least(old_date, new_date).alias("data_compra"),
        "id_origem",
        F.col("valor_processo").cast("decimal(38,8)").alias("valor"),
    )


def is_placeholder_phone(phone: Column) -> Column:
    """Missing, empty or all-zero phones, which identify nobody and must never link records."""
    return phone.isNull() | (phone == "") | phone.rlike(r"^0+\z")


def stg_customers(tb_clientes: DataFrame, tb_crm_clientes: DataFrame) -> DataFrame:
    """Customers linked to CRM leads that have the same main phone, many to many.

    Phones are compared as exact text, so empty and all-zero ones pair with their like; null pairs with
    nothing. Customers without a matching lead are dropped.
    """
    leads = tb_crm_clientes.select(F.col("id").alias("id_crm"), F.col("telefone1").alias("_lead_phone"))
    linked = tb_clientes.join(leads, F.col("telefone1") == F.col("_lead_phone"), "inner")
    return linked.select(
        "id",
        F.trim(F.upper("nome")).alias("nome"),
        F.trim(F.upper("tipo_pessoa")).alias("tipo_pessoa"),
        decode_sex(F.col("sexo")).alias("sexo"),
        F.col("permissionado").alias("permissionario"),
        "cpf", "cnpj",
        F.upper("rg").alias("rg"),
        keep_integer_text(F.col("cnh")).alias("cnh"),
        "iduf_cnh",
        F.to_date("primeira_habilitacao").alias("primeira_habilitacao"),
        F.to_date("nascimento").alias("nascimento"),
        "profissao", "estado_civil",
        integer_text_to_long(F.col("cep")).try_cast("int").alias("cep"),
        "cidade", "bairro",
        F.upper("endereco").alias("endereco"),
        F.upper("complemento").alias("complemento"),
        F.upper("uf").alias("uf"),
        F.lower("numero").alias("numero"),
        "telefone1", "telefone2",
        F.lower("email").alias("email"),
        F.upper("como_conheceu").alias("como_conheceu"),
        "id_sede", "data_cadastro", "status_termo", "contador", "validado", "emailvalidado",
        "id_crm",
    )


def attributed_sales(outcomes: DataFrame, lead_dim: DataFrame, leads_in_funnel: DataFrame,
                     customers: DataFrame, sales: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Credit each recognised sale to an auctioned lead of the same customer.

    Path: auction outcome -> lead (which must have a funnel passage) -> phone -> customer with that phone ->
    that customer's sale. The sale must fall in [listing time, listing time + N days). When the franchisor
    bought the lead and a crediting branch sold it, that branch keeps the credit. Each sale keeps one
    credit: the last touch (latest listing, then highest listing id, then lowest buying branch).
    Placeholder phones identify nobody and link nothing.

    The last touch is the nearest listing before the sale on the phone's time line, so leads and customers
    that share a phone are never paired.
    """
    house = F.col("id_sede") == rules.franchisor_branch
    real = lambda df: df.where(~is_placeholder_phone(F.col("telefone1")))
    lead = real(lead_dim).select(F.col("id_crm_cliente").alias("id_crm"), "telefone1").join(
        leads_in_funnel.select(F.col("id_crm_cliente").alias("id_crm")), "id_crm", "left_semi")
    # Several winners of one auction are one touch; which of their branches counts depends on the seller.
    touches = outcomes.where(F.col("data_entrada").isNotNull()).join(lead, "id_crm").groupBy(
        "telefone1", "data_entrada", "id_lances").agg(
        F.max("data_arremate").alias("data_arremate"), F.min("id_sede").alias("buyer"),
        F.min(F.when(~house, F.col("id_sede"))).alias("other_buyer"), F.max(F.coalesce(house, F.lit(False))).alias("house"))
    sold = sales.join(real(customers).select(F.col("id").alias("id_cliente"), "telefone1"), "id_cliente")
    touch = F.struct("data_entrada", "id_lances", "data_arremate", "buyer", "other_buyer", "house")
    sale = F.struct("id_processo", "id_cliente", "data_compra", F.col("id_sede").alias("sede_venda"), "valor")
    timeline = touches.select("telefone1", F.col("data_entrada").alias("at"), F.col("id_lances").alias("id"), touch.alias("touch")).unionByName(
        sold.select("telefone1", F.col("data_compra").alias("at"), F.col("id_processo").alias("id"), sale.alias("sale")),
        allowMissingColumns=True)
    order = [F.col("at"), F.col("sale").isNotNull(), F.col("id")]
    last = nearest_before(timeline, "telefone1", order, F.col("touch"), "last").where(F.col("sale").isNotNull()).select(
        "telefone1", "sale.*", "last.*")
    credited = last.where(F.col("data_compra") < F.col("data_entrada") + F.make_dt_interval(days=F.lit(rules.attribution_days)))
    keeps = F.col("house") & F.coalesce(F.col("sede_venda").isin(*rules.crediting_branches), F.lit(False))
    return credited.withColumn("sede_arremate", F.when(keeps, F.least("sede_venda", "other_buyer")).otherwise(F.col("buyer"))
                               ).select(*ATTRIBUTED_COLUMNS)
