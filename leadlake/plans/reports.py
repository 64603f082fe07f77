"""Reports aggregated from the marts: revenue, funnel, auctions, disputes, payments and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.functions.dates import micros_between, month_start
from leadlake.operators.ordered import nearest_before
from leadlake.operators.patterns import matches_rule
from leadlake.session import materialize


def monthly_sales_by_branch(sales: DataFrame) -> DataFrame:
    """Recognised sales count and value per selling branch and month of sale."""
    return sales.groupBy("id_sede", month_start(F.col("data_compra")).alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valor").cast("decimal(38,8)").alias("valor_total"))


def funnel_outcomes_by_month(passages: DataFrame) -> DataFrame:
    """Funnel passages and distinct leads per entry month, entry action and outcome."""
    return passages.groupBy(month_start(F.col("data_entrada")).alias("month"), "acao_entrada", "status").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("id_crm_cliente").alias("leads"))


def passage_duration_by_outcome(first_exit_passages: DataFrame) -> DataFrame:
    """How long passages last, per entry action and outcome, in hours.

    Durations are summed exactly in microseconds and divided once, so the mean does not depend on the
    order in which partial sums are combined.
    """
    closed = F.col("data_saida").isNotNull()
    micros = micros_between(F.col("data_saida"), F.col("data_entrada"))
    per_hour = F.lit(3_600_000_000.0)
    agg = first_exit_passages.groupBy("acao_entrada", "status").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(closed).alias("closed"),
        F.sum(micros).alias("_sum"), F.count(micros).alias("_n"), F.max(micros).alias("_max"))
    return agg.select(
        "acao_entrada", "status", "passages", "closed",
        (F.col("_sum").cast("double") / F.col("_n") / per_hour).alias("avg_hours"),
        (F.col("_max").cast("double") / per_hour).alias("max_hours"))


def auction_results_by_month(outcomes: DataFrame) -> DataFrame:
    """Auctions held, auctions won and winning value per month of auction close.

    The winning value is summed over distinct (auction, winner, offer) so listing fan-out is not counted
    twice. Both steps group by month, so the distinct rows are reduced per auction before the shuffle.
    """
    o = outcomes.select(month_start(F.col("data_arremate")).alias("month"), "id_lance_grupo", "id_usuario",
                        "valor_oferta", "lead_arrematado")
    per_auction = o.groupBy("month", "id_lance_grupo").agg(F.max(F.coalesce("lead_arrematado", F.lit(False))).alias("_won"))
    offers = (
        o.where(F.col("lead_arrematado")).select("month", "id_lance_grupo", "id_usuario", "valor_oferta").distinct()
        .groupBy("month").agg(F.sum("valor_oferta").alias("offer_total"))
    )
    counts = per_auction.groupBy("month").agg(
        F.count(F.lit(1)).alias("auctions"), F.count_if("_won").alias("won"))
    return counts.join(offers, counts["month"].eqNullSafe(offers["month"]), "left").select(
        counts["month"], "auctions", "won", F.col("offer_total").cast("decimal(38,2)").alias("offer_total"))


def bidder_activity_by_month(bids: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Bids, winning bids and offered value per bidding user and month."""
    return bids.groupBy("id_usuario", month_start(F.col("data_oferta")).alias("month")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(F.col("id_status") == rules.winning_bid_status).alias("wins"),
        F.sum("valor_oferta").cast("decimal(38,2)").alias("offered"))


def disputes_by_branch(disputed: DataFrame) -> DataFrame:
    """Disputed leads, award rows and price paid per branch and ruling status."""
    per_lead = disputed.groupBy("id_sede", "status", "id_lead").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("valor_final").alias("_valor"))
    return per_lead.groupBy("id_sede", "status").agg(
        F.count("id_lead").alias("leads"), F.sum("_rows").cast("bigint").alias("award_rows"),
        F.sum("_valor").cast("decimal(38,2)").alias("valor_final_total"))


def paid_volume_by_platform(transactions: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Paid transaction count and amounts per payment platform and month."""
    paid = transactions.where(F.col("status") == rules.paid_status)
    return paid.groupBy("plataforma", month_start(F.col("data_criacao_transacao")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("valor_transacao").cast("decimal(38,8)").alias("valor_transacao_total"),
        F.sum("valor_franqueadora").cast("decimal(38,8)").alias("valor_franqueadora_total"))


def log_actions_by_user_day(classified_first: DataFrame) -> DataFrame:
    """Classified CRM actions and distinct leads per author, day and action.

    Repeated rows are removed and the counts taken with map-side partial aggregation, so an author
    writing a large share of the log (the auction robot) is reduced before its rows move.
    """
    keyed = classified_first.withColumn("day", F.to_date("data")).dropDuplicates()
    return keyed.groupBy("id_usuario", "day", "id_acao").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("id_crm_cliente").alias("leads"))


def top_log_authors(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors writing at least ``min_share`` of the log rows, with their row counts.

    Only (author, id) pairs are shuffled to count each row once, and the per-author counts are reduced
    map-side. The per-author table is written once; its total is a single number brought to the driver
    and applied as a literal threshold.
    """
    per_author = materialize(
        log.select("id_usuario", "id").dropDuplicates(["id_usuario", "id"])
        .groupBy("id_usuario").agg(F.count(F.lit(1)).alias("rows_approx"))
    )
    total = per_author.agg(F.sum("rows_approx")).collect()[0][0] or 0
    return per_author.where(F.col("rows_approx") >= F.lit(min_share * total)).select("id_usuario", "rows_approx")


def approx_leads_per_author_month(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows (exact) and distinct leads (HLL sketch, mergeable map-side) per author and month.

    The sketch is exact for small groups and about 1% off for large ones at the default size.
    """
    rows = log.select("id_usuario", month_start(F.col("data")).alias("month"), "id", "id_cliente")
    per_row = rows.dropDuplicates(["id_usuario", "month", "id"])
    return per_row.groupBy("id_usuario", "month").agg(
        F.count(F.lit(1)).alias("rows_exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_config_k)).alias("leads_approx"))


def approx_offer_quantiles(bids: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bid offers per month (rank error <= n/accuracy)."""
    b = bids.where(F.col("valor_oferta").isNotNull() & F.col("data_oferta").isNotNull()).select(
        month_start(F.col("data_oferta")).alias("month"), F.col("valor_oferta").cast("double").alias("v"))
    q = b.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def attribution_rate_by_branch(sales: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per selling branch and month: sales, sales credited to auctioned leads, and their share."""
    credited = attributed.select(F.col("id_processo").alias("_credited"))
    s = sales.join(credited, F.col("id_processo") == F.col("_credited"), "left")
    out = s.groupBy("id_sede", month_start(F.col("data_compra")).alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count("_credited").alias("attributed_sales"),
        F.sum(F.when(F.col("_credited").isNotNull(), F.col("valor"))).cast("decimal(38,8)").alias("attributed_valor"))
    return out.withColumn("attribution_rate", F.col("attributed_sales").cast("double") / F.col("sales"))


def branch_funnel_conversion(first_exit_passages: DataFrame, leads: DataFrame, tb_usuarios: DataFrame,
                             tb_funcao: DataFrame) -> DataFrame:
    """Funnel outcomes per branch of the lead's owner and month of entry, with the win rate.

    A passage belongs to the branch of the role of the lead's owner (NULL when the lead has no owner or
    the owner no known role). ``win_rate`` is won / (won + lost), NULL when neither happened.
    """
    owner_branch = (
        leads.select(F.col("id").alias("_lead"), F.col("id_usuario").alias("_owner"))
        .join(tb_usuarios.select(F.col("id").alias("_owner"), "id_grupo"), "_owner", "left")
        .join(tb_funcao.select(F.col("id").alias("id_grupo"), "id_sede"), "id_grupo", "left")
        .select("_lead", "id_sede")
    )
    p = first_exit_passages.join(owner_branch, F.col("id_crm_cliente") == F.col("_lead"), "left")
    out = p.groupBy("id_sede", month_start(F.col("data_entrada")).alias("month")).agg(
        F.count(F.lit(1)).alias("passages"),
        F.count_if(F.col("status") == "Conquistado").alias("won"),
        F.count_if(F.col("status") == "Perdido").alias("lost"),
        F.count_if(F.col("status") == "Contestado").alias("disputed"),
        F.count_if(F.col("status") == "Aberto").alias("open"),
    )
    decided = F.col("won") + F.col("lost")
    return out.withColumn("win_rate", F.when(decided > 0, F.col("won").cast("double") / decided))


def campaign_return(leads: DataFrame, conversions: DataFrame, auctions: DataFrame, listings: DataFrame,
                    attributed: DataFrame) -> DataFrame:
    """Leads, auctioned leads, and credited sales with their value, per marketing campaign.

    A lead belongs to the campaign of the latest conversion with its ``id_rds`` (then the highest id); leads
    without a conversion are left out. A sale counts for the lead whose auction held the credited listing.
    """
    latest = F.struct("data_criacao", "id", "traffic_campaign")
    campaign = conversions.where(F.col("id_rds").isNotNull()).groupBy("id_rds").agg(
        F.max(latest).alias("_latest")).select("id_rds", "_latest.traffic_campaign")
    lead_of = auctions.where(F.col("id_crm_cliente").isNotNull()).select(F.col("id").alias("id_lance_grupo"), F.col("id_crm_cliente").alias("_lead"))
    auctioned = lead_of.select("_lead").distinct()
    credited = (
        attributed.select("id_lances", "valor").join(listings.select(F.col("id").alias("id_lances"), "id_lance_grupo"), "id_lances")
        .join(lead_of, "id_lance_grupo").groupBy("_lead").agg(F.count(F.lit(1)).alias("_sales"), F.sum("valor").alias("_valor"))
    )
    known = auctioned.join(credited, "_lead", "left").withColumn("_auctioned", F.lit(1))
    return leads.select("id", "id_rds").join(campaign, "id_rds").join(known, F.col("id") == F.col("_lead"), "left").groupBy(
        "traffic_campaign").agg(
        F.count(F.lit(1)).alias("leads"), F.count("_auctioned").alias("leiloados"),
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("vendas"), F.sum("_valor").cast("decimal(38,8)").alias("valor_total"))


def lead_response_time(log: DataFrame, action_rules: list[tuple[int, str, str]], leads: DataFrame, users: DataFrame,
                       rules: Business = BUSINESS) -> DataFrame:
    """How soon branches follow up leads won at auction, per branch of the lead's owner and month of the award.

    The answer to an award is the lead's next action by a person: neither the lead exchange's own entries nor
    the lead's page visits count, nor anything at the time of the award itself. It is the nearest answer on
    the lead's time line, so awards and answers are never paired.
    """
    acao = F.col("acao")
    person = F.coalesce(F.col("id_usuario") != rules.log_robot_user, F.lit(False))
    award = F.when(matches_rule(acao, action_rules, rules.award_action), "award")
    answer = F.when(person & ~matches_rule(acao, action_rules, rules.page_visit_action), "reply")
    events = log.where(F.col("data").isNotNull() & F.col("id_cliente").isNotNull()).select(
        "id", "id_usuario", "id_cliente", "data", F.explode(F.array_compact(F.array(award, answer))).alias("kind")).distinct()
    # Newest first; at one moment awards come before answers, so that only later answers are seen.
    order = [F.col("data").desc(), F.col("kind"), F.col("id"), F.col("id_usuario")]
    won = nearest_before(events, "id_cliente", order, F.when(F.col("kind") == "reply", F.col("data")), "answer").where("kind = 'award'")
    waited = micros_between(F.col("answer"), F.col("data"))
    per_lead = won.groupBy("id_cliente", month_start(F.col("data")).alias("month")).agg(
        F.count(F.lit(1)).alias("awards"), F.count("answer").alias("answered"),
        F.count_if(waited <= 24 * 3_600_000_000).alias("answered_24h"), F.sum(waited).alias("_waited"))
    owner = leads.select(F.col("id").alias("id_cliente"), F.col("id_usuario").alias("_owner")).join(
        users.select(F.col("id").alias("_owner"), "id_sede"), "_owner").select("id_cliente", "id_sede")
    return per_lead.join(owner, "id_cliente", "left").groupBy("id_sede", "month").agg(
        *[F.sum(c).alias(c) for c in ("awards", "answered", "answered_24h")], F.sum("_waited").alias("_waited")).select(
        "id_sede", "month", "awards", "answered", "answered_24h",
        F.when(F.col("answered") > 0, F.col("_waited").cast("double") / F.col("answered") / F.lit(3_600_000_000.0)).alias("avg_hours"))


def receipt_reconciliation(receipts: DataFrame, transactions: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Receipts booked by finance against the paid transactions of the payment platforms, per reference.

    ``receipts`` has ``reference`` (the platform's id of the payment) and ``value``. Amounts are rounded to
    cents before they are summed. Rows without a reference can't be matched and share one line.
    """
    booked = receipts.select("reference", F.lit(True).alias("_booked"), F.col("value").alias("_amount"))
    paid = transactions.where(F.col("status") == rules.paid_status).select(
        F.col("id_plataforma").alias("reference"), F.lit(False).alias("_booked"), F.col("valor_transacao").alias("_amount"))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.round("_amount", 2))), F.lit(0)).cast("decimal(38,2)")
    out = booked.unionByName(paid).groupBy("reference").agg(
        F.count_if("_booked").alias("recebimentos"), total(F.col("_booked")).alias("valor_recebido"),
        F.count_if(~F.col("_booked")).alias("transacoes"), total(~F.col("_booked")).alias("valor_pago"))
    return out.withColumn("situacao", F.when(F.col("reference").isNull(), "sem referencia")
                          .when(F.col("transacoes") == 0, "so recebimento").when(F.col("recebimentos") == 0, "so transacao")
                          .when(F.col("valor_recebido") == F.col("valor_pago"), "confere").otherwise("diverge"))
