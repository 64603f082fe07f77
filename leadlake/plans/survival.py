"""How long it takes until a funnel passage ends, and how it ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.plans.funnel import OPEN_STATUS


def outcome_curves(passages: DataFrame, present: Column, rules: Business = BUSINESS) -> DataFrame:
    """The chance that a passage is still open, lost, won or disputed after any number of days, per entry action.

    ``passages`` are first-exit passages and ``present`` the time up to which they are known. Open passages count as
    long as they have been watched: they are at risk of ending until then (product-limit estimate with competing
    outcomes). The time lines run over counts per day, of which there are few, however many passages there are.
    """
    days = F.extract(F.lit("DAY"), F.coalesce("data_saida", present) - F.col("data_entrada"))
    ended = F.when(F.col("status") != OPEN_STATUS, F.col("status"))
    labels = [label for _, label in rules.exit_labels]
    counts = passages.groupBy("acao_entrada", days.alias("dia")).agg(
        F.count(F.lit(1)).alias("_all"), F.count(ended).alias("_ended"), *[F.count_if(ended == label).alias(f"_{label}") for label in labels])
    later = Window.partitionBy("acao_entrada").orderBy(F.desc("dia"))
    so_far = Window.partitionBy("acao_entrada").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("em_risco", F.sum("_all").over(later)).where("_ended > 0")
    open_still = at_risk.withColumn("aberto", F.product(1 - F.col("_ended") / F.col("em_risco")).over(so_far))
    before = F.coalesce(F.lag("aberto").over(Window.partitionBy("acao_entrada").orderBy("dia")), F.lit(1.0))
    curves = open_still.withColumn("_before", before)
    return curves.select("acao_entrada", F.col("dia").cast("long").alias("dia"), "em_risco", "aberto", *[
        F.sum(F.col("_before") * F.col(f"_{label}") / F.col("em_risco")).over(so_far).alias(label.lower()) for label in labels])
