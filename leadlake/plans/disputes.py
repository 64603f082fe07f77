"""Disputed auctioned leads: the dispute, the award, the price paid and the ruling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import format_day_month_year
from leadlake.functions.money import amount_after_marker, amount_pt_br
from leadlake.operators.topk import latest_per_key

DISPUTE_COLUMNS = ["id_lead", "nome", "telefone", "unidade", "id_sede", "funcionario", "id_funcionario", "motivo",
                   "data_contestacao", "data_arremate", "valor_final", "status"]

# Text markers, matched ignoring case (the money marker is matched exactly).
DISPUTE_MARK = "contest"
AWARD_MARK = "lead arrematado"
RULING_MARK = "deferi"
REJECTED_MARK = "indeferi"


def _has(text: Column, mark: str) -> Column:
    return F.lower(text).contains(mark)


def _starts(text: Column, mark: str) -> Column:
    return F.lower(text).startswith(mark)


def award_amounts(log: DataFrame, pt_br: bool = False) -> DataFrame:
    """The amount paid on every award log line (text starting with the award phrase, any case).

    The default reads the amount as the dispute report does; ``pt_br`` reads one well-formed Brazilian
    currency value instead.
    """
    amount = amount_pt_br(F.col("acao")) if pt_br else amount_after_marker(F.col("acao"))
    return log.where(_starts(F.col("acao"), AWARD_MARK)).select(
        "id", F.col("id_cliente").alias("id_crm_cliente"), "data", amount.alias("valor"))


def latest_dispute_per_lead(log: DataFrame) -> DataFrame:
    """Per lead, its highest-id log row that mentions a dispute (rulings that mention it included)."""
    d = log.where(_has(F.col("acao"), DISPUTE_MARK) & F.col("id_cliente").isNotNull()).withColumnRenamed(
        "id_cliente", "id_crm_cliente")
    return latest_per_key(d, ["id_crm_cliente"], ["id", "data", "acao"], ["id"])


def dispute_facts(log: DataFrame) -> DataFrame:
    """Per lead with a dispute: the latest dispute, the latest award line and the latest ruling.

    One grouped pass over the relevant log rows; maxima of structs keep the whole row of the highest id
    and are reduced map-side before the shuffle.
    """
    acao = F.col("acao")
    relevant = log.where(
        F.col("id_cliente").isNotNull()
        & (_has(acao, DISPUTE_MARK) | _starts(acao, AWARD_MARK) | _has(acao, RULING_MARK)))
    facts = relevant.groupBy(F.col("id_cliente").alias("_lead")).agg(
        F.max(F.when(_has(acao, DISPUTE_MARK), F.struct("id", "data"))).alias("_dispute"),
        F.max(F.when(_starts(acao, AWARD_MARK), F.struct("id", "acao"))).alias("_award"),
        F.max(F.when(_has(acao, RULING_MARK), F.struct("id", "acao"))).alias("_ruling"),
    )
    return facts.where(F.col("_dispute").isNotNull())


def disputed_leads(leads: DataFrame, tb_usuarios: DataFrame, tb_funcao: DataFrame, tb_sedes: DataFrame,
                   log: DataFrame, results: DataFrame | None = None, pt_br: bool = False) -> DataFrame:
    """Disputed leads with owner, branch, dispute date, award dates, price paid and ruling status.

    A lead qualifies when its owner has a role whose branch exists and it has a dispute log row. It
    gives one row per log row mentioning the award, or one row with no award date. Newest dispute first.
    ``results`` names the lead's result code; without it the reason is null.
    """
    owners = (
        tb_usuarios.select(F.col("id").alias("id_funcionario"), F.lower("nome").alias("funcionario"), "id_grupo")
        .join(tb_funcao.select(F.col("id").alias("_role"), F.col("id_sede").alias("_branch")),
              F.col("id_grupo") == F.col("_role"), "inner")
        .join(tb_sedes.select(F.col("id").alias("id_sede"), F.upper("sede").alias("unidade")),
              F.col("_branch") == F.col("id_sede"), "inner")
    )
    lead_rows = leads.select(F.col("id").alias("id_lead"), F.upper("nome").alias("nome"),
                             F.col("telefone1").alias("telefone"), "id_usuario", *(["id_resultado_lead"] if results is not None else []))
    if results is None:
        lead_rows = lead_rows.withColumn("motivo", F.lit(None).cast("string"))
    else:
        lead_rows = lead_rows.join(results.select(F.col("id_resultado").alias("id_resultado_lead"), F.col("resultado").alias("motivo")),
                                   "id_resultado_lead", "left")
    facts = dispute_facts(log)
    qualified = (
        lead_rows.join(facts, F.col("id_lead") == F.col("_lead"), "inner")
        .join(owners, F.col("id_usuario") == F.col("id_funcionario"), "inner")
    )
    award_dates = log.where(_has(F.col("acao"), AWARD_MARK) & F.col("id_cliente").isNotNull()).select(
        F.col("id_cliente").alias("_a_lead"), F.col("data").alias("_a_data"))
    # One row per award line (an inner join, which adaptive execution can split for a lead with very
    # many award lines), plus one row for each qualified lead without any.
    awarded = qualified.join(award_dates, F.col("id_lead") == F.col("_a_lead"), "inner").drop("_a_lead")
    award_leads = award_dates.select("_a_lead").distinct()
    not_awarded = qualified.join(award_leads, F.col("id_lead") == F.col("_a_lead"), "left_anti").withColumn(
        "_a_data", F.lit(None).cast("timestamp_ntz"))
    rows = awarded.unionByName(not_awarded)
    amount = amount_pt_br(F.col("_award.acao")) if pt_br else amount_after_marker(F.col("_award.acao"))
    ruling = F.col("_ruling.acao")
    status = (
        F.when(F.col("_ruling").isNull(), F.lit("PENDENTE"))
        .when(_has(ruling, REJECTED_MARK), F.lit("INDEFERIDA"))
        .otherwise(F.lit("DEFERIDA"))
    )
    out = rows.select(
        "id_lead", "nome", "telefone", "unidade", "id_sede", "funcionario", "id_funcionario",
        "motivo",
        format_day_month_year(F.col("_dispute.data")).alias("data_contestacao"),
        format_day_month_year(F.col("_a_data")).alias("data_arremate"),
        amount.alias("valor_final"),
        status.alias("status"),
        F.col("_dispute.id").alias("_dispute_id"),
    )
    return out.orderBy(F.col("_dispute_id").desc()).drop("_dispute_id")
