"""Cases and payments: value candidates, the cleaned case view, first payments and list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.functions.dates import clean_iso_date
from leadlake.operators.topk import earliest_per_key

def case_value_candidates(tb_processos_tipopgto: DataFrame, bundles: DataFrame, tb_transacoes: DataFrame,
                          rules: Business = BUSINESS) -> DataFrame:
    """Every value source a case could take, one row per case and existing source (never added up).

    * legacy:  the sum of the case's lines of a known type other than the gateway type;
    * direct:  the sum of gateway lines, each counted once per transaction pointing at it;
    * bundled: the value of the lowest-id gateway line, when the case is listed in a bundle that has
      a transaction.

    A sum over NULL values is NULL but the source still exists.
    """
    gw = F.lit(rules.gateway_payment_type)
    lines = tb_processos_tipopgto.where(F.col("id_processo").isNotNull()).select(
        "id", "id_processo", "valor", "id_tipopgto")
    legacy = (
        lines.where(F.col("id_tipopgto").isNotNull() & (F.col("id_tipopgto") != gw))
        .groupBy("id_processo").agg(F.sum("valor").alias("valor"))
        .select("id_processo", F.lit("legacy").alias("origem_valor"), "valor")
    )
    gateway = lines.where(F.col("id_tipopgto") == gw)
    line_tx = tb_transacoes.select(F.col("id_processo_tipopgto").alias("_line")).where(F.col("_line").isNotNull())
    direct = (
        gateway.join(line_tx, F.col("id") == F.col("_line"), "inner")
        .groupBy("id_processo").agg(F.sum("valor").alias("valor"))
        .select("id_processo", F.lit("direct").alias("origem_valor"), "valor")
    )
    bundle_tx = tb_transacoes.select(F.col("id_agrupamento").alias("_bundle")).where(F.col("_bundle").isNotNull())
    paid_cases = (
        bundles.join(bundle_tx, F.col("id") == F.col("_bundle"), "left_semi")
        .select(F.col("id_processo").alias("_case")).distinct()
    )
    first_gateway = earliest_per_key(gateway, ["id_processo"], ["valor"], ["id"])
    bundled = (
        first_gateway.join(paid_cases, F.col("id_processo") == F.col("_case"), "left_semi")
        .select("id_processo", F.lit("bundled").alias("origem_valor"), "valor")
    )
    out = legacy.unionByName(direct).unionByName(bundled)
    return out.select("id_processo", "origem_valor", F.col("valor").cast("decimal(38,8)").alias("valor"))


def chosen_case_value(candidates: DataFrame) -> DataFrame:
    """The first existing candidate per case, in the order legacy, direct, bundled."""
    prio = F.when(F.col("origem_valor") == "legacy", 1).when(F.col("origem_valor") == "direct", 2).otherwise(3)
    ranked = candidates.withColumn("_prio", prio)
    return earliest_per_key(ranked, ["id_processo"], ["valor", "origem_valor"], ["_prio"])


def registering_branch(tb_usuarios: DataFrame, tb_funcao: DataFrame) -> DataFrame:
    """User id to the branch of the user's role; users whose role is unknown are absent."""
    roles = tb_funcao.select(F.col("id").alias("_role"), F.col("id_sede").alias("id_sede_cadastro"))
    return tb_usuarios.select(F.col("id").alias("_user"), "id_grupo").join(
        roles, F.col("id_grupo") == F.col("_role"), "inner").select("_user", "id_sede_cadastro")


def stg_cases(tb_processos: DataFrame, case_values: DataFrame, tb_usuarios: DataFrame,
              tb_funcao: DataFrame) -> DataFrame:
    """One cleaned row per sellable case: it has a value and a registering user with a known role."""
    users = registering_branch(tb_usuarios, tb_funcao)
    values = case_values.select(F.col("id_processo").alias("_case"), F.col("valor").alias("valor_processo"))
    p = (
        tb_processos.join(values, F.col("id") == F.col("_case"), "inner")
        .join(users, F.col("id_usuario_cadastro") == F.col("_user"), "inner")
    )
    return p.select(
        "id", "id_cliente", "id_servico",
        F.trim("ait").alias("ait"),
        F.trim(F.upper("placa")).alias("placa"),
        "uf_placa", "id_orgao",
        F.trim("status").alias("status"),
        "id_usuario_responsavel", "id_usuario_cadastro", "id_sede_cadastro",
        F.trim(F.lower("observacao")).alias("observacao"),
        F.trim(F.upper("chassi")).alias("chassi"),
        F.trim("renavam").alias("renavam"),
        F.trim("numero_processamento").alias("numero_processamento"),
        "id_nivel", "id_multiplicador", "cod_ajuda", "data_cadastro", "instancia", "id_origem",
        "valor_processo",
    )


def paying_transactions(tb_transacoes: DataFrame, bundles: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """(case, transaction, time) for every paid transaction, directly or through a bundle listing the case."""
    paid = tb_transacoes.where(F.col("status") == F.lit(rules.paid_status)).select(
        "id", "id_processo", "id_agrupamento", "data_criacao_transacao")
    direct = paid.where(F.col("id_processo").isNotNull()).select(
        F.col("id_processo").alias("case_id"), F.col("id").alias("tx_id"), "data_criacao_transacao")
    listed = bundles.select(F.col("id").alias("_bundle"), F.col("id_processo").alias("case_id"))
    via_bundle = paid.where(F.col("id_agrupamento").isNotNull()).join(
        listed, F.col("id_agrupamento") == F.col("_bundle"), "inner"
    ).select("case_id", F.col("id").alias("tx_id"), "data_criacao_transacao")
    return direct.unionByName(via_bundle)


def first_paid_transaction(tb_transacoes: DataFrame, bundles: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Each case paid at least once: the time of its first paid transaction and how many paid it."""
    pays = paying_transactions(tb_transacoes, bundles, rules)
    return pays.groupBy(F.col("case_id").alias("id_processo")).agg(
        F.min("data_criacao_transacao").alias("data_primeiro_pagamento"),
        F.count_distinct("tx_id").alias("n_pagamentos"),
    )


def stg_case_events(tb_processos_eventos: DataFrame) -> DataFrame:
    """Case progress events: deadline text validated into a date, notes lower-cased."""
    e = tb_processos_eventos
    return e.select(
        "id", "id_processo", "status",
        clean_iso_date(F.col("data_limite")).alias("data_limite"),
        F.lower("observacoes").alias("observacoes"),
        "id_usuario", "id_andamento", "situacao_evento", "data",
    )


def case_list_price(tb_processos: DataFrame, tb_perguntas: DataFrame, tb_valores: DataFrame,
                    tb_servicos: DataFrame, question_services: tuple = (1, 2), question_price_service: int = 1,
                    excluded_category: int = 1) -> DataFrame:
    """List price of each case.

    Services 1 and 2 are priced by question: the case's help code names a question, whose level and
    multiplier pick the price of service 1. Other services take their own price unless their category
    is excluded. Several prices for one key resolve to the lowest.
    """
    by_question = (
        tb_perguntas.join(tb_valores.where(F.col("id_servico") == question_price_service)
                          .select("id_multiplicador", "id_nivel", F.col("valor").alias("_price")),
                          ["id_multiplicador", "id_nivel"], "inner")
        .select(F.trim("codigo").try_cast("bigint").alias("_code"), "_price")
        .where(F.col("_code").isNotNull())
        .groupBy("_code").agg(F.min("_price").alias("_q_price"))
    )
    by_service = (
        tb_servicos.where(F.col("id_cat_servico") != excluded_category).select(F.col("id").alias("_svc"))
        .join(tb_valores.select(F.col("id_servico").alias("_svc"), F.col("valor").alias("_price")), "_svc")
        .groupBy("_svc").agg(F.min("_price").alias("_s_price"))
    )
    is_question = F.col("id_servico").isin(*question_services)
    p = tb_processos.select(
        "id", "id_servico",
        F.when(is_question, F.col("cod_ajuda")).alias("_qkey"),
        F.when(~is_question, F.col("id_servico")).alias("_skey"),
    )
    priced = (
        p.join(by_question, F.col("_qkey") == F.col("_code"), "left")
        .join(by_service, F.col("_skey") == F.col("_svc"), "left")
    )
    return priced.select("id", "id_servico",
                         F.coalesce("_q_price", "_s_price").cast("decimal(19,2)").alias("valor_tabelado"))


def open_cases_without_payment(cases: DataFrame, first_paid: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Open cases with a value but no paid transaction yet, for collection follow-up."""
    open_cases = cases.where(F.col("status").isin(*rules.open_statuses))
    paid = first_paid.select(F.col("id_processo").alias("_paid"))
    return open_cases.join(paid, F.col("id") == F.col("_paid"), "left_anti").select(
        "id", "id_cliente", "status", "id_sede_cadastro", "data_cadastro", "valor_processo")


def overdue_cases(cases: DataFrame, events: DataFrame, as_of, rules: Business = BUSINESS) -> DataFrame:
    """How many open cases have a latest progress event whose deadline is strictly before ``as_of``.

    The latest event is the one with the greatest time, an event without time counting as the newest
    and ties going to the highest event id. A NULL deadline on it does not fall back to older events.
    Always one row, 0 when nothing qualifies.
    """
    open_ids = cases.where(F.col("status").isin(*rules.open_statuses)).select(F.col("id").alias("_case"))
    ev = events.join(open_ids, F.col("id_processo") == F.col("_case"), "left_semi").select(
        "id_processo", F.col("data").isNull().alias("_undated"), "data", F.col("id").alias("_event"), "data_limite")
    latest = ev.groupBy("id_processo").agg(F.max(F.struct("_undated", "data", "_event", "data_limite")).alias("_l"))
    as_of_col = F.lit(as_of).cast("date") if not hasattr(as_of, "_jc") else as_of
    overdue = latest.where(F.col("_l.data_limite").isNotNull() & (F.to_date(F.col("_l.data_limite")) < as_of_col))
    return overdue.agg(F.count(F.lit(1)).cast("bigint").alias("qtd_processos_validos"))


def stg_services(tb_servicos: DataFrame, tb_categoria_servicos: DataFrame) -> DataFrame:
    """Services with a price tier and a category label.

    Tier: AVA+ for categories 7 and 9 or services 47-49 and 51-53; else AVB for categories 1, 5, 10, 11
    and 12; else AVA; only a missing category gives 'outros'. Label: a description containing
    'Embriaguez' is 'TE - Embriaguez' in category 6 and 'PA - Embriaguez' in category 8; otherwise the
    category name, or 'Outros'.
    """
    cat = tb_categoria_servicos.select(F.col("id").alias("_cat"), "categoria_servico")
    s = tb_servicos.join(cat, F.col("id_cat_servico") == F.col("_cat"), "left")
    tier = (
        F.when(F.col("id_cat_servico").isin(7, 9) | F.col("id").isin(47, 48, 49, 51, 52, 53), "AVA+")
        .when(F.col("id_cat_servico").isin(1, 5, 10, 11, 12), "AVB")
        .when(~F.col("id_cat_servico").isin(1, 5, 10, 11, 12), "AVA")
        .otherwise("outros")
    )
    drunk = F.col("descricao").contains("Embriaguez")
    label = (
        F.when(drunk & (F.col("_cat") == 6), "TE - Embriaguez")
        .when(drunk & (F.col("_cat") == 8), "PA - Embriaguez")
        .when(F.col("categoria_servico").isNull(), "Outros")
        .otherwise(F.col("categoria_servico"))
    )
    return s.select("id", "descricao", "id_cat_servico", tier.alias("especificacao"), label.alias("categorias"))
