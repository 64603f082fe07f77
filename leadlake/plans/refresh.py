"""Warehouse refreshes: the scheduled full rebuild and an incremental refresh from changed raw rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.plans import auctions, cases, disputes, funnel, sales, source_tests, staging
from leadlake.session import materialize
from leadlake.sources.ingest import Source, land_source
from leadlake.sources.publish import publish_table, publish_view
from leadlake.sources.raw import LandedTables, RawTables

# The raw tables of the three syncs: production database, lead exchange and finance.
SOURCES = {
    "producao": ["tb_sedes", "tb_funcao", "tb_usuarios", "tb_crm_clientes", "tb_crm_log_clientes", "tb_crm_resultado_lead",
                 "tb_crm_servicos_clientes", "tb_processos", "tb_processos_tipopgto", "tb_processos_agrupados",
                 "tb_processos_eventos", "tb_transacoes", "tb_clientes", "tb_servicos", "tb_categoria_servicos",
                 "tb_orgaos", "origem", "tb_response_api_fipe", "tb_qualificacao_rds"],
    "bolsa": ["tb_bol_lances_grupo", "tb_bol_lances", "tb_bol_lances_cli"],
    "nibo": ["niboreceipts"],
}
# Marts that are joined on a lead or case are laid out by it, all in the same number of buckets.
BUCKETS = 16
LAYOUT = {"dim_crm_leads": ("id_crm_cliente", BUCKETS), "fact_crm_leads": ("id_crm_cliente", BUCKETS),
          "fact_crm_leads_first_exit": ("id_crm_cliente", BUCKETS), "fact_vendas": ("id_processo", BUCKETS),
          "lead_overview": ("id_crm_cliente", BUCKETS)}
REPORT = "step string, name string, state string, rows bigint"


def staging_views(raw: RawTables, landed: set[str], rules: list[tuple[int, str, str]]) -> dict[str, DataFrame | None]:
    """Every staging view by name; None if a raw table that it needs has not been landed."""
    bundles = lambda: staging.stg_case_bundles(raw.tb_processos_agrupados)
    case_values = lambda: cases.chosen_case_value(
        cases.case_value_candidates(raw.tb_processos_tipopgto, bundles(), raw.tb_transacoes))
    one_table = {
        "stg_listings": (staging.stg_listings, "tb_bol_lances"), "stg_bids": (staging.stg_bids, "tb_bol_lances_cli"),
        "stg_auctions": (staging.stg_auctions, "tb_bol_lances_grupo"), "stg_leads": (staging.stg_leads, "tb_crm_clientes"),
        "stg_lead_services": (staging.stg_lead_services, "tb_crm_servicos_clientes"),
        "stg_vehicles": (staging.stg_vehicles, "tb_response_api_fipe"), "stg_receipts": (staging.stg_receipts, "niboreceipts"),
        "stg_authorities": (staging.stg_authorities, "tb_orgaos"), "stg_origins": (staging.stg_origins, "origem"),
        "stg_case_bundles": (staging.stg_case_bundles, "tb_processos_agrupados"),
        "stg_case_events": (cases.stg_case_events, "tb_processos_eventos"),
        "stg_conversions": (staging.stg_conversions, "tb_qualificacao_rds"), "stg_branches": (staging.stg_branches, "tb_sedes"),
        "stg_transactions": (staging.stg_transactions, "tb_transacoes"),
    }
    views = {name: (lambda build=build, table=table: build(raw[table]), [table]) for name, (build, table) in one_table.items()} | {
        "stg_customers": (lambda: sales.stg_customers(raw.tb_clientes, raw.tb_crm_clientes), ["tb_clientes", "tb_crm_clientes"]),
        "stg_lead_log": (lambda: staging.stg_lead_log(raw.tb_crm_log_clientes, rules), ["tb_crm_log_clientes"]),
        "stg_users": (lambda: staging.stg_users(raw.tb_usuarios, raw.tb_funcao), ["tb_usuarios", "tb_funcao"]),
        "stg_services": (lambda: cases.stg_services(raw.tb_servicos, raw.tb_categoria_servicos), ["tb_servicos", "tb_categoria_servicos"]),
        "stg_payments": (lambda: staging.stg_payments(raw.tb_processos_tipopgto, bundles()),
                         ["tb_processos_tipopgto", "tb_processos_agrupados"]),
        # Several marts read the cases: written once.
        "stg_cases": (lambda: materialize(cases.stg_cases(raw.tb_processos, case_values(), raw.tb_usuarios, raw.tb_funcao)),
                      ["tb_processos", "tb_processos_tipopgto", "tb_processos_agrupados", "tb_transacoes", "tb_usuarios", "tb_funcao"]),
    }
    return {name: build() if landed.issuperset(tables) else None for name, (build, tables) in views.items()}


def configured_sources(spark: SparkSession, folder: str) -> list[Source]:
    """The three sources: databases named by ``spark.leadlake.source.<name>.url``, else exported files in ``folder``."""
    return [Source(name, tuple(tables), url=spark.conf.get(f"spark.leadlake.source.{name}.url", None), folder=folder)
            for name, tables in SOURCES.items()]


def refresh_warehouse(spark: SparkSession, sources: list[Source], rules: list[tuple[int, str, str]], root: str,
                      as_of: dt.date) -> DataFrame:
    """Full refresh: land the sources, test what has landed, rebuild every staging view, publish the marts.

    Returns one row per raw table (landed or missing), declared test (passed, failed or not run, with its
    failures), staging view (registered or skipped) and mart (published, with its rows, or skipped). Views and
    marts are skipped if a raw table that they need is missing. Failed tests are reported and stop nothing.
    """
    tables = {t: df for source in sources for t, df in land_source(spark, source, root).items()}
    raw, landed = LandedTables(spark, tables), set(tables)
    report = [("source", f"{source.name}.{t}", "landed" if t in landed else "missing", None) for source in sources for t in source.tables]

    tests = source_tests.source_quality_report(raw).unionByName(source_tests.other_source_tests(raw))
    tests = materialize(tests.select(  # run now, before anything is published
        F.lit("test").alias("step"), F.concat_ws(" ", "check_name", F.concat_ws(".", "table_name", "column_name")).alias("name"),
        F.when(F.col("failures").isNull(), "not run").when(F.col("failures") == 0, "passed").otherwise("failed").alias("state"),
        F.col("failures").alias("rows")))

    views = staging_views(raw, landed, rules)
    for name, view in views.items():
        report.append(("view", name, "registered" if view is not None else "skipped", None))
        if view is not None:
            publish_view(view, name)

    log = "tb_crm_log_clientes"
    actions = materialize(funnel.funnel_actions(raw[log], rules)) if log in landed else None
    people = ["tb_usuarios", "tb_funcao"]
    done: dict[str, DataFrame] = {}
    # In order: later marts read earlier ones. Each with the views, marts and raw tables that it needs.
    marts = {
        "dim_crm_leads": (lambda: staging.lead_dimension(views["stg_leads"]), ["stg_leads"]),
        "fact_crm_leads": (lambda: funnel.lead_passages(actions), [log]),
        "fact_crm_leads_first_exit": (lambda: funnel.lead_passages_first_exit(actions), [log]),
        "fact_leads_leiloados": (lambda: auctions.auction_outcomes(
            views["stg_auctions"], views["stg_listings"], views["stg_bids"], raw.tb_usuarios, raw.tb_funcao),
            ["stg_auctions", "stg_listings", "stg_bids", *people]),
        "fact_leads_contestados": (lambda: disputes.disputed_leads(
            raw.tb_crm_clientes, raw.tb_usuarios, raw.tb_funcao, raw.tb_sedes, staging.distinct_rows(raw[log]),
            raw.tb_crm_resultado_lead if "tb_crm_resultado_lead" in landed else None), ["tb_crm_clientes", "tb_sedes", log, *people]),
        "fact_vendas": (lambda: sales.recognized_sales(
            views["stg_cases"], views["stg_branches"], cases.first_paid_transaction(raw.tb_transacoes, views["stg_case_bundles"])),
            ["stg_cases", "stg_branches"]),
        "fact_vendas_bolsa": (lambda: sales.attributed_sales(
            done["fact_leads_leiloados"], done["dim_crm_leads"], funnel.leads_with_passages(actions), raw.tb_clientes, done["fact_vendas"]),
            ["fact_leads_leiloados", "dim_crm_leads", "fact_vendas", "tb_clientes", log]),
        "agg_consultas_atrasadas": (lambda: cases.overdue_cases(views["stg_cases"], views["stg_case_events"], as_of),
                                    ["stg_cases", "stg_case_events"]),
    }
    for name, (build, needs) in marts.items():
        if all(n in landed or n in done or views.get(n) is not None for n in needs):
            done[name] = publish_table(build(), name, layer="mart", root=root, buckets=LAYOUT.get(name))
        else:
            report.append(("mart", name, "skipped", None))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("mart").alias("step"), F.lit(name).alias("name"), F.lit("published").alias("state"), "rows") for name, df in done.items()]
    return reduce(lambda a, b: a.unionByName(b), counts, spark.createDataFrame(report, REPORT).unionByName(tests))


@dataclass
class Marts:
    """The incrementally maintained marts, keyed for replacement."""
    passages: DataFrame        # by id_crm_cliente
    outcomes: DataFrame        # by id_lance_grupo
    sales: DataFrame           # by id_processo
    leads: DataFrame           # by id_crm_cliente
    first_exit: DataFrame      # by id_crm_cliente
    disputes: DataFrame        # by id_lead
    attributed: DataFrame      # by telefone1
    overdue: DataFrame         # one row


def changed_keys(raw: RawTables, changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys whose mart rows must be recomputed, from the raw rows changed since the previous run.

    A log row restates its lead's passages; a bid, listing or auction restates that auction; a transaction restates
    the case it pays, directly, through its payment line or through a bundle listing it; a payment line, bundle or case
    row restates its cases. A changed user, or one whose role or branch changed, restates the auctions they won, the
    cases they registered and the disputes of their leads (``owned``).
    """
    def new(table: str) -> DataFrame:
        return changes[table] if table in changes else raw[table].limit(0)

    def one_column(name: str, *parts: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [p.toDF(name) for p in parts]).where(F.col(name).isNotNull()).distinct()

    roles = one_column("id_grupo", new("tb_funcao").select("id"), raw.tb_funcao.join(
        new("tb_sedes").select(F.col("id").alias("id_sede")), "id_sede", "left_semi").select("id"))
    users = materialize(one_column("_user", new("tb_usuarios").select("id"), raw.tb_usuarios.join(roles, "id_grupo", "left_semi").select("id")))
    of_users = lambda table, user: raw[table].join(users, F.col(user) == F.col("_user"), "left_semi")

    bundles, tx = staging.stg_case_bundles(raw.tb_processos_agrupados), new("tb_transacoes")
    via_bundle = tx.join(bundles.select(F.col("id").alias("id_agrupamento"), F.col("id_processo").alias("_c")), "id_agrupamento").select("_c")
    via_line = tx.select(F.col("id_processo_tipopgto").alias("id")).join(
        raw.tb_processos_tipopgto.select("id", F.col("id_processo").alias("_c")), "id").select("_c")
    return {
        "leads": new("tb_crm_log_clientes").select(F.col("id_cliente").alias("id_crm_cliente")).distinct(),
        "lead_rows": one_column("id_crm_cliente", new("tb_crm_clientes").select("id")),
        "owned": one_column("id_crm_cliente", of_users("tb_crm_clientes", "id_usuario").select("id")),
        "auctions": one_column("id_lance_grupo", new("tb_bol_lances_cli").select("id_lance"), new("tb_bol_lances").select("id_lance_grupo"),
                               new("tb_bol_lances_grupo").select("id"), of_users("tb_bol_lances_cli", "id_usuario").select("id_lance")),
        "cases": one_column("id_processo", tx.select("id_processo"), via_bundle, via_line, new("tb_processos").select("id"),
                            new("tb_processos_tipopgto").select("id_processo"),
                            staging.stg_case_bundles(new("tb_processos_agrupados")).select("id_processo"),
                            of_users("tb_processos", "id_usuario_cadastro").select("id")),
    }


def replace_keys(previous: DataFrame, recomputed: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Previous rows of untouched keys plus the recomputed rows of touched keys (NULL keys match NULL)."""
    k = keys.select(F.col(key).alias("_k"))
    kept = previous.join(k, previous[key].eqNullSafe(k["_k"]), "left_anti")
    return kept.unionByName(recomputed.select(*previous.columns))


def touched_phones(previous: Marts, now: dict[str, DataFrame], leads: DataFrame, keys: dict[str, DataFrame],
                   customers: DataFrame, customers_new: DataFrame) -> DataFrame:
    """Phones whose attributed sales may differ, from the touched leads, auctions, cases and customers.

    A sale is credited on the time line of one phone. What left a phone is known from the previous marts,
    what came to it from the recomputed rows in ``now`` and the current ``leads`` and ``customers``.
    """
    auctioned = previous.outcomes.join(keys["auctions"], "id_lance_grupo", "left_semi").select("id_crm").unionByName(
        now["outcomes"].select("id_crm")).select(F.col("id_crm").alias("id_crm_cliente"))
    lead_ids = keys["leads"].unionByName(keys["lead_rows"]).unionByName(auctioned).distinct()
    buyers = now["sales"].select("id_cliente").unionByName(customers_new.select(F.col("id").alias("id_cliente"))).distinct()
    credited = previous.attributed
    phones = [
        previous.leads.join(lead_ids, "id_crm_cliente", "left_semi"), leads.join(lead_ids, "id_crm_cliente", "left_semi"),
        customers.join(buyers, F.col("id") == F.col("id_cliente"), "left_semi"),
        credited.join(keys["cases"], "id_processo", "left_semi"), credited.join(buyers, "id_cliente", "left_semi"),
    ]
    return reduce(lambda a, b: a.unionByName(b), [df.select("telefone1") for df in phones]).distinct()


def incremental_refresh(previous: Marts, raw: RawTables, changes: dict[str, DataFrame],
                        rules: list[tuple[int, str, str]], as_of: dt.date, keys: dict[str, DataFrame] | None = None) -> Marts:
    """Refresh the marts by recomputing only the keys touched by the changed raw rows.

    ``changes`` holds the raw rows changed since the previous run, by table; tables without changes may be left out.
    ``keys`` are their :func:`changed_keys`, if the caller has written them already.
    A payment line or bundle that may have moved between cases comes in its old and its new version. Each mart is recomputed from the current raw
    tables restricted to the touched keys (semi-joins push the restriction before the heavy work) and merged
    by key with the previous version, in no order. The recomputed rows are written as they are made, so that
    no plan holds several marts. The overdue cases are counted anew, since deadlines pass
    without any changed row.
    """
    bundles = staging.stg_case_bundles(raw.tb_processos_agrupados)
    keys = keys or {name: materialize(k) for name, k in changed_keys(raw, changes).items()}  # each restricts several marts
    lead_keys = keys["leads"]
    log = raw.tb_crm_log_clientes.join(lead_keys, F.col("id_cliente").eqNullSafe(F.col("id_crm_cliente")), "left_semi")
    actions = materialize(funnel.funnel_actions(log, rules))
    first_exit = replace_keys(previous.first_exit, materialize(funnel.lead_passages_first_exit(actions)), lead_keys, "id_crm_cliente")

    lead_rows = raw.tb_crm_clientes.join(keys["lead_rows"], F.col("id") == F.col("id_crm_cliente"), "left_semi")
    leads = replace_keys(previous.leads, staging.lead_dimension(staging.stg_leads(lead_rows)), keys["lead_rows"], "id_crm_cliente")

    disputed = lead_keys.unionByName(keys["lead_rows"]).unionByName(keys["owned"]).distinct().withColumnRenamed("id_crm_cliente", "id_lead")
    disputes_now = materialize(disputes.disputed_leads(
        raw.tb_crm_clientes.join(disputed, F.col("id") == F.col("id_lead"), "left_semi"), raw.tb_usuarios, raw.tb_funcao, raw.tb_sedes,
        staging.distinct_rows(raw.tb_crm_log_clientes.join(disputed, F.col("id_cliente") == F.col("id_lead"), "left_semi")),
        raw.tb_crm_resultado_lead if raw.has("tb_crm_resultado_lead") else None))

    auction_keys = keys["auctions"]
    a = raw.tb_bol_lances_grupo.join(auction_keys, F.col("id") == F.col("id_lance_grupo"), "left_semi")
    listings = raw.tb_bol_lances.join(auction_keys, "id_lance_grupo", "left_semi")
    bids = raw.tb_bol_lances_cli.join(auction_keys, F.col("id_lance") == F.col("id_lance_grupo"), "left_semi")
    outcomes_now = materialize(auctions.auction_outcomes(
        staging.stg_auctions(a), staging.stg_listings(listings), staging.stg_bids(bids), raw.tb_usuarios,
        raw.tb_funcao))
    outcomes = replace_keys(previous.outcomes, outcomes_now, auction_keys, "id_lance_grupo")

    case_keys = keys["cases"]
    p = raw.tb_processos.join(case_keys, F.col("id") == F.col("id_processo"), "left_semi")
    lines = raw.tb_processos_tipopgto.join(case_keys, "id_processo", "left_semi")
    values = cases.chosen_case_value(cases.case_value_candidates(lines, bundles, raw.tb_transacoes))
    recomputed_cases = cases.stg_cases(p, values, raw.tb_usuarios, raw.tb_funcao)
    # The semi-join is pushed below the grouping, so only the touched cases' payments are aggregated.
    paid = cases.first_paid_transaction(raw.tb_transacoes, bundles).join(case_keys, "id_processo", "left_semi")
    sales_now = materialize(sales.recognized_sales(recomputed_cases, staging.stg_branches(raw.tb_sedes), paid))
    sold = replace_keys(previous.sales, sales_now, case_keys, "id_processo")

    phones = materialize(touched_phones(previous, {"outcomes": outcomes_now, "sales": sales_now}, leads, keys,
                                        raw.tb_clientes, changes.get("tb_clientes", raw.tb_clientes.limit(0))))
    attributed = materialize(sales.attributed_sales(
        outcomes, leads.join(phones, "telefone1", "left_semi"), first_exit.select("id_crm_cliente"),
        raw.tb_clientes.join(phones, "telefone1", "left_semi"), sold))

    all_values = cases.chosen_case_value(cases.case_value_candidates(raw.tb_processos_tipopgto, bundles, raw.tb_transacoes))
    return Marts(
        passages=replace_keys(previous.passages, materialize(funnel.lead_passages(actions)), lead_keys, "id_crm_cliente"),
        outcomes=outcomes,
        sales=sold,
        leads=leads,
        first_exit=first_exit,
        disputes=replace_keys(previous.disputes, disputes_now, disputed, "id_lead"),
        attributed=replace_keys(previous.attributed, attributed, phones, "telefone1"),
        overdue=materialize(cases.overdue_cases(cases.stg_cases(raw.tb_processos, all_values, raw.tb_usuarios, raw.tb_funcao),
                                                cases.stg_case_events(raw.tb_processos_eventos), as_of)),
    )
