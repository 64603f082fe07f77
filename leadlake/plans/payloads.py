"""What saved JSON payloads hold, without a declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.session import materialize, setting


def parsed(text: Column) -> Column:
    """The value that ``text`` is, as a variant; null unless it is one complete JSON value.

    Spark ignores what follows a value. So the text has to be readable as the only item of a list and as a field.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))
    return F.when(field.isNotNull(), F.try_variant_get(item, "$[0]", "variant"))


def _kind(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    kinds = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return reduce(lambda out, k: F.when(name == k, F.lit(kinds[k])).otherwise(out), kinds, F.lit("number"))


def payload_fields(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Every path that occurs in JSON texts, with its types: one row per ``caminho`` and ``tipo``.

    ``valores`` counts the values with that path and type, ``corpos`` the texts with at least one. Paths start with
    ``$``; a field adds a dot and its name, a list item ``[]``. Texts that aren't one complete JSON value have the type
    ``invalid``; null texts don't count. Of fields with the same name in one object the last counts.

    The texts are taken apart level by level, so new fields and deeper nesting need no change here.
    """
    text = bodies.where(F.col(body).isNotNull()).select(F.monotonically_increasing_id().alias("id"), F.col(body).alias("text"))
    with setting(text.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        level = materialize(text.select("id", F.lit("$").alias("path"), parsed(F.col("text")).alias("value")))
    levels = []
    while True:
        kind = F.when(F.col("value").isNull(), F.lit("invalid")).otherwise(_kind(F.col("value")))
        found = level.withColumn("kind", kind)
        levels.append(found.groupBy("id", "path", "kind").count())
        inner = found.where(F.col("kind").isin("object", "array"))
        step = F.when(F.col("kind") == "array", F.lit("[]")).otherwise(F.concat(F.lit("."), F.col("key")))
        inner = inner.lateralJoin(text.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "item"))
        level = materialize(inner.select("id", F.concat("path", step).alias("path"), F.col("item").alias("value")))
        if level.isEmpty():
            break
    # Differently nested fields may have paths that read alike.
    each = reduce(DataFrame.unionByName, levels).groupBy("id", "path", "kind").agg(F.sum("count").alias("n"))
    return each.groupBy(F.col("path").alias("caminho"), F.col("kind").alias("tipo")).agg(
        F.sum("n").alias("valores"), F.count(F.lit(1)).alias("corpos"))
