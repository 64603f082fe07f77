"""One function per published query: ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` is the folder of the raw layer (one Parquet table per source table). Every job reads the
raw tables it needs, builds its plan from the staging views and marts, and returns a lazy DataFrame.
Jobs that publish or land data also write, then return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import quality
from leadlake.operators.inclusion import find_relationships as _find_relationships
from leadlake.operators.patterns import classify_by_patterns
from leadlake.plans import (activity, auctions, cases, credit, customers, disputes, funnel, identity, payloads, propensity, refresh, reports, sales,
                            source_tests, staging, survival, templates)
from leadlake.schemas import raw_schema
from leadlake.session import materialize, work_dir
from leadlake.sources import publish
from leadlake.sources.raw import RawTables, raw_path
from leadlake.sources.seeds import action_rules, load_action_rules as _load_action_rules
from leadlake.streaming import landing, log_counts, passages, payments


def _published(mart: DataFrame, name: str) -> DataFrame:
    """Replace the mart's table in the session's warehouse folder and read it back."""
    return publish.publish_table(mart, name, layer="mart", buckets=refresh.LAYOUT.get(name))


# ---- staging views ---------------------------------------------------------------------------------

def stg_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_listings(RawTables(spark, raw_dir).tb_bol_lances)


def stg_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_bids(RawTables(spark, raw_dir).tb_bol_lances_cli)


def stg_auctions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_auctions(RawTables(spark, raw_dir).tb_bol_lances_grupo)


def stg_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_leads(RawTables(spark, raw_dir).tb_crm_clientes)


def lead_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the lead dimension and read it back."""
    return _published(staging.lead_dimension(stg_leads(spark, raw_dir)), "dim_crm_leads")


def stg_branches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_branches(RawTables(spark, raw_dir).tb_sedes)


def stg_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return staging.stg_users(raw.tb_usuarios, raw.tb_funcao)


def stg_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_transactions(RawTables(spark, raw_dir).tb_transacoes)


def stg_case_bundles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_case_bundles(RawTables(spark, raw_dir).tb_processos_agrupados)


def bad_bundle_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.bad_bundle_tokens(RawTables(spark, raw_dir).tb_processos_agrupados)


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return staging.stg_payments(raw.tb_processos_tipopgto, staging.stg_case_bundles(raw.tb_processos_agrupados))


def load_action_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The checked-in log-action rules (the raw folder is not needed)."""
    return _load_action_rules(spark)


def stg_lead_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_lead_log(RawTables(spark, raw_dir).tb_crm_log_clientes, action_rules(spark))


def stg_lead_log_first_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_lead_log(RawTables(spark, raw_dir).tb_crm_log_clientes, action_rules(spark),
                                first_match=True)


# ---- cases and payments ------------------------------------------------------------------------------

def _case_values(raw: RawTables) -> DataFrame:
    bundles = staging.stg_case_bundles(raw.tb_processos_agrupados)
    return cases.case_value_candidates(raw.tb_processos_tipopgto, bundles, raw.tb_transacoes)


def case_value_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _case_values(RawTables(spark, raw_dir))


def _stg_cases(raw: RawTables) -> DataFrame:
    chosen = cases.chosen_case_value(_case_values(raw))
    return cases.stg_cases(raw.tb_processos, chosen, raw.tb_usuarios, raw.tb_funcao)


def stg_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stg_cases(RawTables(spark, raw_dir))


def _first_paid(raw: RawTables) -> DataFrame:
    return cases.first_paid_transaction(raw.tb_transacoes, staging.stg_case_bundles(raw.tb_processos_agrupados))


def first_paid_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _first_paid(RawTables(spark, raw_dir))


def open_cases_without_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return cases.open_cases_without_payment(_stg_cases(raw), _first_paid(raw))


def _recognized_sales(raw: RawTables) -> DataFrame:
    return sales.recognized_sales(_stg_cases(raw), staging.stg_branches(raw.tb_sedes), _first_paid(raw))


def recognized_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the recognised sales and read them back."""
    return _published(_recognized_sales(RawTables(spark, raw_dir)), "fact_vendas")


def monthly_sales_by_branch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_sales_by_branch(_recognized_sales(RawTables(spark, raw_dir)))


def paid_volume_by_platform(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.paid_volume_by_platform(stg_transactions(spark, raw_dir))


# ---- funnel ------------------------------------------------------------------------------------------

def _funnel_actions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return funnel.funnel_actions(RawTables(spark, raw_dir).tb_crm_log_clientes, action_rules(spark))


def lead_passages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the funnel passages and read them back."""
    return _published(funnel.lead_passages(_funnel_actions(spark, raw_dir)), "fact_crm_leads")


def _first_exit_passages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return funnel.lead_passages_first_exit(_funnel_actions(spark, raw_dir))


def lead_passages_first_exit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the funnel passages with one row per entry and read them back."""
    return _published(_first_exit_passages(spark, raw_dir), "fact_crm_leads_first_exit")


def branch_funnel_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel outcomes and win rate per owner branch and month of entry."""
    raw = RawTables(spark, raw_dir)
    return reports.branch_funnel_conversion(_first_exit_passages(spark, raw_dir), raw.tb_crm_clientes,
                                            raw.tb_usuarios, raw.tb_funcao)


def funnel_outcomes_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.funnel_outcomes_by_month(funnel.lead_passages(_funnel_actions(spark, raw_dir)))


def passage_duration_by_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.passage_duration_by_outcome(_first_exit_passages(spark, raw_dir))


def log_actions_by_user_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    log = RawTables(spark, raw_dir).tb_crm_log_clientes.select(
        "id", "id_usuario", F.col("id_cliente").alias("id_crm_cliente"), "data", "acao")
    classified = classify_by_patterns(log, "acao", action_rules(spark), first_match=True).drop("acao", "descricao_acao")
    return reports.log_actions_by_user_day(classified)


def top_log_authors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_log_authors(RawTables(spark, raw_dir).tb_crm_log_clientes)


def approx_leads_per_author_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_leads_per_author_month(RawTables(spark, raw_dir).tb_crm_log_clientes)


# ---- lead exchange -----------------------------------------------------------------------------------

def _auction_outcomes(raw: RawTables) -> DataFrame:
    return auctions.auction_outcomes(
        staging.stg_auctions(raw.tb_bol_lances_grupo), staging.stg_listings(raw.tb_bol_lances),
        staging.stg_bids(raw.tb_bol_lances_cli), raw.tb_usuarios, raw.tb_funcao)


def auction_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the auction outcomes and read them back."""
    return _published(_auction_outcomes(RawTables(spark, raw_dir)), "fact_leads_leiloados")


def bid_volume_per_auction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return auctions.bid_volume(stg_bids(spark, raw_dir))


def auction_results_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.auction_results_by_month(_auction_outcomes(RawTables(spark, raw_dir)))


def bidder_activity_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.bidder_activity_by_month(stg_bids(spark, raw_dir))


def approx_offer_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_offer_quantiles(staging.distinct_rows(RawTables(spark, raw_dir).tb_bol_lances_cli))


# ---- disputes ----------------------------------------------------------------------------------------

def _log(raw: RawTables) -> DataFrame:
    return staging.distinct_rows(raw.tb_crm_log_clientes)


def _disputed_leads(raw: RawTables, pt_br: bool = False) -> DataFrame:
    return disputes.disputed_leads(raw.tb_crm_clientes, raw.tb_usuarios, raw.tb_funcao, raw.tb_sedes, _log(raw),
                                   raw.tb_crm_resultado_lead, pt_br=pt_br)


def disputed_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the disputed leads, newest dispute first, and read them back."""
    return publish.in_written_order(_published(_disputed_leads(RawTables(spark, raw_dir)), "fact_leads_contestados"))


def disputes_by_branch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.disputes_by_branch(_disputed_leads(RawTables(spark, raw_dir)))


def award_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return disputes.award_amounts(_log(RawTables(spark, raw_dir)))


def award_amounts_pt_br(spark: SparkSession, raw_dir: str) -> DataFrame:
    return disputes.award_amounts(_log(RawTables(spark, raw_dir)), pt_br=True)


def latest_dispute_per_lead(spark: SparkSession, raw_dir: str) -> DataFrame:
    return disputes.latest_dispute_per_lead(_log(RawTables(spark, raw_dir)))


# ---- data quality ------------------------------------------------------------------------------------

def check_unique_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_unique(RawTables(spark, raw_dir).tb_crm_log_clientes, "id")


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_not_null(RawTables(spark, raw_dir).tb_sedes, "sede")


def check_relationship(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return quality.check_relationship(raw.tb_bol_lances_cli.select("id", "id_lance"), "id_lance",
                                      raw.tb_bol_lances_grupo, "id")


def source_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return source_tests.source_quality_report(RawTables(spark, raw_dir))


def other_source_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return source_tests.other_source_tests(RawTables(spark, raw_dir))


# Reference day for reports that compare deadlines with "today"; fixed so results are reproducible.
DEFAULT_AS_OF = dt.date(2025, 7, 1)


# ---- publishing ---------------------------------------------------------------------------------------

def register_staging_view(spark: SparkSession, raw_dir: str, name: str = "stg_branches") -> DataFrame:
    """Expose the branch staging view to SQL under ``name`` and select everything from it."""
    return publish.publish_file_view(spark, name, raw_path(raw_dir, "tb_sedes"), staging.BRANCH_COLUMNS)


def publish_mart_table(spark: SparkSession, raw_dir: str, name: str = "recognized_sales",
                       layer: str = "Mart") -> DataFrame:
    """Publish the recognised sales mart as ``mart.recognized_sales`` and read it back."""
    return publish.publish_table(_recognized_sales(RawTables(spark, raw_dir)), name, layer=layer)


# Decimal columns wider than the embedded database allows keep their scale at a narrower precision.
WAREHOUSE_COLUMN_TYPES = {"valor": "DECIMAL(31,8)"}


def warehouse_url(spark: SparkSession) -> str:
    """The BI warehouse JDBC URL (``spark.leadlake.warehouse.url``); an in-process database by default."""
    return spark.conf.get("spark.leadlake.warehouse.url", None) or f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def publish_marts_jdbc(spark: SparkSession, raw_dir: str, table: str = "RECOGNIZED_SALES") -> DataFrame:
    """Deliver the recognised sales mart to the BI warehouse over JDBC and read it back."""
    return publish.publish_jdbc(_recognized_sales(RawTables(spark, raw_dir)), warehouse_url(spark), table,
                                column_types=WAREHOUSE_COLUMN_TYPES, connections=8, split_col="id_processo")


# ---- streaming ---------------------------------------------------------------------------------------

def _table_glob(raw_dir: str, table: str) -> str:
    # A one-alternative glob names exactly this table's file(s) as a stream source.
    return f"{raw_dir.rstrip('/')}/{{{table}.parquet}}"


# A stream job keeps its progress and results in the folder ``state``; called again with the same folder, it
# goes on with the files that have arrived since. Without one it starts anew.

def stream_lead_log(spark: SparkSession, raw_dir: str, state: str | None = None) -> DataFrame:
    """Land the activity log as a stream into a raw table and return the landed rows."""
    run = state or work_dir(spark, "stream_lead_log")
    return landing.ingest_stream(spark, _table_glob(raw_dir, "tb_crm_log_clientes"), raw_schema("tb_crm_log_clientes"),
                                 f"{run}/raw", f"{run}/checkpoint")


def stream_first_payments(spark: SparkSession, raw_dir: str, state: str | None = None) -> DataFrame:
    run = state or work_dir(spark, "stream_first_payments")
    return payments.stream_first_payments(spark, _table_glob(raw_dir, "tb_transacoes"), raw_schema("tb_transacoes"),
                                          f"{run}/out", f"{run}/checkpoint")


def stream_log_action_counts(spark: SparkSession, raw_dir: str, state: str | None = None) -> DataFrame:
    run = state or work_dir(spark, "stream_log_action_counts")
    return log_counts.stream_log_action_counts(
        spark, _table_glob(raw_dir, "tb_crm_log_clientes"), raw_schema("tb_crm_log_clientes"), action_rules(spark),
        f"{run}/out", f"{run}/checkpoint")


def stream_lead_passages(spark: SparkSession, raw_dir: str, state: str | None = None) -> DataFrame:
    run = state or work_dir(spark, "stream_lead_passages")
    return passages.stream_lead_passages(
        spark, _table_glob(raw_dir, "tb_crm_log_clientes"), raw_schema("tb_crm_log_clientes"), action_rules(spark),
        f"{run}/out", f"{run}/checkpoint")


# ---- identity ----------------------------------------------------------------------------------------

def lead_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return identity.lead_identity_clusters(RawTables(spark, raw_dir).tb_crm_clientes)


# ---- jobs over extra raw tables (customers, case events, price tables, payloads) ---------------------

def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return sales.stg_customers(raw.tb_clientes, raw.tb_crm_clientes)


def stg_case_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cases.stg_case_events(RawTables(spark, raw_dir).tb_processos_eventos)


def stg_conversions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_conversions(RawTables(spark, raw_dir).tb_qualificacao_rds)


def _lead_dimension(raw: RawTables) -> DataFrame:
    return staging.lead_dimension(staging.stg_leads(raw.tb_crm_clientes))


def attributed_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales credited to auctioned leads."""
    raw = RawTables(spark, raw_dir)
    actions = funnel.funnel_actions(raw.tb_crm_log_clientes, action_rules(spark))
    return sales.attributed_sales(_auction_outcomes(raw), _lead_dimension(raw), funnel.leads_with_passages(actions), raw.tb_clientes,
                                  _recognized_sales(raw))


def shared_sale_credit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The value of each sale shared among all auction listings before it."""
    raw = RawTables(spark, raw_dir)
    actions = funnel.funnel_actions(raw.tb_crm_log_clientes, action_rules(spark))
    outcomes = _auction_outcomes(raw)
    matched = materialize(credit.listings_before_sales(outcomes, _lead_dimension(raw), funnel.leads_with_passages(actions), raw.tb_clientes,
                                                       _recognized_sales(raw)))
    return credit.shared_sale_credit(matched, credit.listings(outcomes))


def lead_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish everything known about each lead in one row and read it back."""
    raw = RawTables(spark, raw_dir)
    return _published(customers.lead_overview(
        _lead_dimension(raw), _auction_outcomes(raw), _first_exit_passages(spark, raw_dir), _disputed_leads(raw), attributed_sales(spark, raw_dir)),
        "lead_overview")


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returning customers and their spending by month of first purchase."""
    return customers.customer_cohorts(_recognized_sales(RawTables(spark, raw_dir)))


# The time up to which the raw tables are complete, for reports on what is still open.
PRESENT = dt.datetime(2026, 1, 1)


def outcome_curves(spark: SparkSession, raw_dir: str, present: dt.datetime = PRESENT) -> DataFrame:
    """Chances of each outcome of a funnel passage within any number of days, as known at ``present``."""
    until = F.lit(present).cast("timestamp_ntz")
    log = RawTables(spark, raw_dir).tb_crm_log_clientes.where((F.col("data") < until) & F.col("id_cliente").isNotNull())
    return survival.outcome_curves(funnel.lead_passages_first_exit(funnel.funnel_actions(log, action_rules(spark))), until)


def activity_any_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish a summary of each day, and answer from these for the week, month, quarter and year before every day."""
    raw = RawTables(spark, raw_dir)
    days = _published(activity.daily_summaries(raw.tb_crm_log_clientes, staging.distinct_rows(raw.tb_bol_lances_cli)), "daily_activity")
    return activity.activity_in_spans(days, [7, 30, 90, 365])


def payload_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All fields in the marketing tool's webhook bodies, with their types."""
    return payloads.payload_fields(RawTables(spark, raw_dir).tb_qualificacao_rds)


def log_templates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The recurring sentence forms of the activity log, with the rule that most of their rows match."""
    return templates.log_templates(_log(RawTables(spark, raw_dir)), action_rules(spark))


LINKED_TABLES = ["tb_processos", "tb_processos_tipopgto", "tb_processos_agrupados", "tb_transacoes", "tb_usuarios", "tb_funcao", "tb_sedes",
                 "tb_bol_lances_grupo", "tb_bol_lances", "tb_bol_lances_cli", "tb_crm_clientes", "tb_crm_log_clientes", "tb_clientes",
                 "tb_processos_eventos", "tb_qualificacao_rds", "tb_crm_resultado_lead"]


def find_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which id columns of the raw tables refer to which others."""
    raw = RawTables(spark, raw_dir)
    return _find_relationships({t: raw[t] for t in LINKED_TABLES})


def attribution_rate_by_branch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.attribution_rate_by_branch(_recognized_sales(RawTables(spark, raw_dir)), attributed_sales(spark, raw_dir))


def campaign_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What marketing campaigns brought in."""
    raw = RawTables(spark, raw_dir)
    return reports.campaign_return(raw.tb_crm_clientes, staging.stg_conversions(raw.tb_qualificacao_rds), raw.tb_bol_lances_grupo,
                                   raw.tb_bol_lances, attributed_sales(spark, raw_dir))


def lead_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How soon branches follow up leads won at auction."""
    raw = RawTables(spark, raw_dir)
    return reports.lead_response_time(raw.tb_crm_log_clientes, action_rules(spark), raw.tb_crm_clientes,
                                      staging.stg_users(raw.tb_usuarios, raw.tb_funcao))


def overdue_cases(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the number of open cases whose latest progress event has a deadline before ``as_of``."""
    raw = RawTables(spark, raw_dir)
    return _published(cases.overdue_cases(_stg_cases(raw), cases.stg_case_events(raw.tb_processos_eventos), as_of),
                      "agg_consultas_atrasadas")


# ---- models ------------------------------------------------------------------------------------------

def lead_win_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open first-exit passages scored by a model trained on closed passages."""
    raw = RawTables(spark, raw_dir)
    rules = action_rules(spark)
    classified = staging.classified_actions(raw.tb_crm_log_clientes, rules)
    passages = funnel.lead_passages_first_exit(funnel.funnel_actions(raw.tb_crm_log_clientes, rules))
    return propensity.lead_win_propensity(passages, classified, raw.tb_crm_clientes, raw.tb_bol_lances_grupo)


# ---- refresh -----------------------------------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scheduled full refresh of the warehouse; one row per raw table, test, staging view and mart.

    Tables come from the configured source databases; without these, from the exports in ``raw_dir``.
    """
    return refresh.refresh_warehouse(spark, refresh.configured_sources(spark, raw_dir), action_rules(spark), spark.conf.get("spark.sql.warehouse.dir"),
                                     as_of=DEFAULT_AS_OF)
