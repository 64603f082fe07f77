"""Activity over any span of days from one small summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: about 1.6% error for distinct leads, 0.7% of the rows for the middle bid.
LEADS_SIZE, OFFERS_SIZE = 12, 400


def daily_summaries(log: DataFrame, bids: DataFrame) -> DataFrame:
    """One row per day with a log row or a bid: sketches of its leads and offers, and its number of offers.

    ``bids`` should have each bid once; copies of log rows don't matter. Rows without a date don't count.
    """
    leads = log.where("data is not null").groupBy(F.to_date("data").alias("dia")).agg(
        F.hll_sketch_agg("id_cliente", F.lit(LEADS_SIZE)).alias("leads"))
    offer = F.col("valor_oferta").cast("double")
    offers = bids.where("data_oferta is not null").groupBy(F.to_date("data_oferta").alias("dia")).agg(
        F.count(offer).alias("lances"), F.when(F.count(offer) > 0, F.kll_sketch_agg_double(offer, F.lit(OFFERS_SIZE))).alias("ofertas"))
    return leads.join(offers, "dia", "full").select("dia", "leads", F.coalesce("lances", F.lit(0)).alias("lances"), "ofertas")


def activity_in_spans(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """Distinct leads, bids and the middle bid for spans of days that end with each day that has a summary.

    Sketches are merged, so neither the grouping nor the order of days matters and no older row is read.
    """
    def reached(span: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda k: F.struct(k.alias("k"), F.lit(span).alias("janela")))
    ahead = F.explode(F.concat(*map(reached, spans)))
    days = summaries.select(F.col("dia").alias("_dia"))
    spread = summaries.withColumn("_ahead", ahead).select(
        F.date_add("dia", F.col("_ahead.k")).alias("dia"), F.col("_ahead.janela").alias("janela"), "leads", "lances", "ofertas")
    merged = spread.join(days, F.col("dia") == F.col("_dia"), "left_semi").groupBy("dia", "janela").agg(
        F.hll_union_agg("leads").alias("leads"), F.sum("lances").alias("lances"),
        F.kll_merge_agg_double("ofertas", F.lit(OFFERS_SIZE)).alias("ofertas"))
    middle = F.when(F.col("lances") > 0, F.kll_sketch_get_quantile_double("ofertas", F.lit(0.5)))
    return merged.select("dia", "janela", F.coalesce(F.hll_sketch_estimate("leads"), F.lit(0)).alias("leads_aprox"), "lances", middle.alias("oferta_mediana"))
