"""Credit for a sale shared among all auction listings that came before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.operators.ordered import carried, in_slices
from leadlake.plans.sales import is_placeholder_phone

LISTING_ORDER = ["data_entrada", "id_lances"]


def listings_before_sales(outcomes: DataFrame, lead_dim: DataFrame, leads_in_funnel: DataFrame, customers: DataFrame,
                          sales: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Each recognised sale with every listing that may have led to it: one row per sale and listing.

    A listing may if its lead has a funnel passage and the customer's phone, and if the sale came less than the
    attribution days later. Both sides are joined on the phone and a stretch of that many days, so a phone shared by
    very many leads and customers doesn't pair them all.
    """
    days = rules.attribution_days
    stretch = lambda at: F.floor(F.datediff(F.col(at), F.lit("2000-01-01").cast("date")) / days)
    real = lambda df: df.where(~is_placeholder_phone(F.col("telefone1")))
    lead = real(lead_dim).select(F.col("id_crm_cliente").alias("id_crm"), "telefone1").join(
        leads_in_funnel.select(F.col("id_crm_cliente").alias("id_crm")), "id_crm", "left_semi")
    touches = listings(outcomes).where("data_entrada is not null").join(lead, "id_crm").withColumn(
        "_stretch", F.explode(F.array(stretch("data_entrada"), stretch("data_entrada") + 1)))
    sold = sales.join(real(customers).select(F.col("id").alias("id_cliente"), "telefone1"), "id_cliente").select(
        "telefone1", "id_processo", "data_compra", "valor", stretch("data_compra").alias("_stretch"))
    in_time = (F.col("data_entrada") <= F.col("data_compra")) & (
        F.col("data_compra") < F.col("data_entrada") + F.make_dt_interval(days=F.lit(days)))
    return sold.join(touches, ["telefone1", "_stretch"]).where(in_time).drop("telefone1", "_stretch")


def listings(outcomes: DataFrame) -> DataFrame:
    """The auction listings of all leads, once each, however many winners an auction has."""
    return outcomes.where("id_lances is not null").groupBy("id_lances").agg(
        *[F.first(c).alias(c) for c in ("id_crm", "origem_lead", "data_entrada")])


def steps(matched: DataFrame, all_listings: DataFrame) -> DataFrame:
    """How often each kind of lead follows another one on the way to a sale, or to none.

    A path has the listings of a sale, or those of a lead without any sale, in order. ``before`` and ``after`` are the
    kinds as one-field structs; a null before begins a path, a null after ends it, in a sale if ``sold``.
    """
    unsold = all_listings.where("id_crm is not null").join(
        matched.select("id_crm").distinct(), "id_crm", "left_anti")
    station = F.struct("origem_lead")
    paths = matched.select(F.struct(F.lit(True).alias("sold"), F.col("id_processo").alias("id")).alias("path"), station.alias("station"), *LISTING_ORDER).unionByName(
        unsold.select(F.struct(F.lit(False).alias("sold"), F.col("id_crm").alias("id")).alias("path"), station.alias("station"), *LISTING_ORDER))
    order = [F.col("data_entrada").isNull(), *map(F.col, LISTING_ORDER)]
    cut = in_slices(paths, [F.col("path"), *order])
    near = carried(carried(cut, "path", order, {"before": F.col("station")}), "path", order, {"after": F.col("station")}, backwards=True)
    sold = F.col("path.sold")
    begun = near.where("before is null").select(F.col("before"), F.col("station").alias("after"), sold.alias("sold"))
    return near.select(F.col("station").alias("before"), "after", sold.alias("sold")).unionByName(begun).groupBy("before", "after", "sold").count()


def station_weights(counts: list[tuple]) -> list[tuple]:
    """What share of the chance of a sale each station holds, from (before, after, sold, count) steps.

    A walk goes on from each place as often as the paths do. If it fails wherever it would reach a station, that
    station's share is lost: the chance of ever reaching it times the chance of a sale from there, over the whole chance.
    """
    stations = sorted({s for before, after, _, _ in counts for s in (before, after) if s is not None}, key=lambda s: (s[0] is not None, s))
    place = {None: 0, **{s: k + 1 for k, s in enumerate(stations)}}
    moves, sale = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for before, after, sold, n in counts:
        total[place[before]] += n
        if after is not None:
            moves[place[before], place[after]] += n
        elif sold:
            sale[place[before]] += n
    total[total == 0] = 1
    visits = np.linalg.inv(np.eye(len(place)) - moves / total[:, None])
    chance = visits @ (sale / total)
    if chance[0] <= 0:
        return []
    return [(s[0], float(visits[0, k] / visits[k, k] * chance[k] / chance[0])) for s, k in place.items() if s is not None]


def shared_sale_credit(matched: DataFrame, all_listings: DataFrame) -> DataFrame:
    """Each sale's value shared among its listings in proportion to the weight of their kinds of lead.

    The driver handles one number for each pair of kinds that follow each other; kinds are a short list of words.
    """
    counted = [(r.before and tuple(r.before), r.after and tuple(r.after), r.sold, r["count"]) for r in steps(matched, all_listings).collect()]
    weights = matched.sparkSession.createDataFrame(station_weights(counted), "_kind string, _weight double")
    weighed = matched.join(weights, F.col("origem_lead").eqNullSafe(F.col("_kind")))
    whole = weighed.groupBy("id_processo").agg(F.sum("_weight").alias("_whole"))
    share = F.col("_weight") / F.col("_whole")
    return weighed.join(whole, "id_processo").select(
        "id_processo", "id_lances", "origem_lead", share.alias("participacao"), (share * F.col("valor").cast("double")).alias("valor_creditado"))
