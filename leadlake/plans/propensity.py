"""Win propensity of open funnel passages, learnt from closed ones with Spark ML.

Each passage (one per entry, closed by its first exit) becomes a feature row: how it entered the
funnel, the lead's activity before the entry, the lead's profile and its auction history. Passages
that ended won or lost train a logistic regression; open passages are scored with the probability of
ending won. Feature building is joins and grouped aggregates; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import hours_between
from leadlake.operators.ordered import in_slices, running
from leadlake.session import materialize

WON, LOST, OPEN = "Conquistado", "Perdido", "Aberto"
NUMERIC = ["actions_before", "activities_before", "hours_since_created", "auctions", "max_auction_value",
           "has_email", "has_phone", "entry_hour"]
CATEGORICAL = ["acao_entrada", "uf", "score"]


def passage_features(passages: DataFrame, classified: DataFrame, leads: DataFrame, auctions: DataFrame) -> DataFrame:
    """One feature row per passage, using only what was known at the entry time.

    Entries, actions and auctions of a lead form one timeline, read once with running counts: an entry sees
    the actions before it and the auctions closed by then. The work grows with the events, not with entries
    times events, and a lead with very many of them is spread over several tasks.
    """
    lead = leads.select(
        F.col("id").alias("id_crm_cliente"), F.upper(F.trim("uf")).alias("uf"), F.col("creatAt").alias("_created"),
        (F.trim(F.coalesce("email", F.lit(""))) != "").cast("int").alias("has_email"),
        (F.trim(F.coalesce("telefone1", F.lit(""))) != "").cast("int").alias("has_phone"))
    entry = passages.select("id_crm_cliente", F.col("data_entrada").alias("_t"), F.lit(1).alias("_kind"),
                            F.struct("ordem_passagem", "acao_entrada", "data_entrada", "status").alias("_entry"))
    known = F.col("id_crm_cliente").isNotNull() & F.col("_t").isNotNull()
    action = classified.select("id_crm_cliente", F.col("data").alias("_t"), F.lit(2).alias("_kind"), F.lit(1).alias("_action"),
                               (F.col("id_acao") == 1).cast("int").alias("_activity")).where(known)
    auction = auctions.select("id_crm_cliente", F.col("timeout").alias("_t"), F.lit(0).alias("_kind"), F.lit(1).alias("_auction"),
                              F.col("valor").cast("double").alias("_value"), F.lower(F.trim("score")).alias("_score")).where(known)
    timeline = entry.unionByName(action, allowMissingColumns=True).unionByName(auction, allowMissingColumns=True)
    order = [F.col("_t"), F.col("_kind")]
    seen = running(in_slices(timeline, [F.col("id_crm_cliente"), *order]), "id_crm_cliente", order,
                   {"actions_before": F.col("_action"), "activities_before": F.col("_activity"), "auctions": F.col("_auction")},
                   {"max_auction_value": F.col("_value"), "score": F.col("_score")})
    f = seen.where(F.col("_entry").isNotNull()).select("*", "_entry.*").drop("_t", "_kind").join(lead, "id_crm_cliente", "left")
    return f.select(
        "id_crm_cliente", "ordem_passagem", "data_entrada", "status",
        F.coalesce("acao_entrada", F.lit("?")).alias("acao_entrada"),
        F.coalesce("uf", F.lit("?")).alias("uf"), F.coalesce("score", F.lit("?")).alias("score"),
        F.coalesce("actions_before", F.lit(0)).cast("double").alias("actions_before"),
        F.coalesce("activities_before", F.lit(0)).cast("double").alias("activities_before"),
        F.coalesce(hours_between(F.col("data_entrada"), F.col("_created")), F.lit(0.0)).alias("hours_since_created"),
        F.coalesce("auctions", F.lit(0)).cast("double").alias("auctions"),
        F.coalesce("max_auction_value", F.lit(0.0)).alias("max_auction_value"),
        F.coalesce("has_email", F.lit(0)).cast("double").alias("has_email"),
        F.coalesce("has_phone", F.lit(0)).cast("double").alias("has_phone"),
        F.hour("data_entrada").cast("double").alias("entry_hour"),
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Closed passages with a won (1) or lost (0) label."""
    closed = features.where(F.col("status").isin(WON, LOST))
    return closed.withColumn("label", (F.col("status") == WON).cast("double"))


def fit_propensity(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Index and one-hot the categories, assemble the features and fit a logistic regression."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, standardization=True,
                            maxIter=50)
    return Pipeline(stages=idx + [ohe, vec, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of ending won for each row."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("p_won", vector_to_array("probability")[1])


def lead_win_propensity(passages: DataFrame, classified: DataFrame, leads: DataFrame,
                        auctions: DataFrame) -> DataFrame:
    """Open passages scored by their chance of ending won rather than lost."""
    # Features feed both training and scoring: write them once.
    features = materialize(passage_features(passages, classified, leads, auctions))
    model = fit_propensity(training_rows(features))
    open_rows = features.where(F.col("status") == OPEN)
    return score(model, open_rows).select("id_crm_cliente", "ordem_passagem", "data_entrada", "acao_entrada",
                                          F.col("p_won").alias("p_won"))
