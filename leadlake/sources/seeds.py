"""Seed lookups checked into the repository (small CSV files with a header)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACTION_RULES_SCHEMA = "id_acao int, padrao_texto string, descricao string"
ACTION_RULES_PATH = os.path.join(os.path.dirname(os.path.dirname(__file__)), "data", "log_action_rules.csv")


def read_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a quoted UTF-8 CSV lookup with a header under a declared schema."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def load_action_rules(spark: SparkSession, path: str = ACTION_RULES_PATH) -> DataFrame:
    """The log-action rules: id, LIKE pattern over lower-cased text, and label."""
    return read_seed(spark, path, ACTION_RULES_SCHEMA)


_RULES_CACHE: dict[tuple[str, float], list[tuple[int, str, str]]] = {}


def action_rules(spark: SparkSession, path: str = ACTION_RULES_PATH) -> list[tuple[int, str, str]]:
    """The rules as a short list, ordered by id, for building classification expressions.

    The seed is a hand-kept file that ships with the code, so all of it fits on the driver. A local
    seed file is read once per version of the file.
    """
    key = (path, os.path.getmtime(path) if os.path.exists(path) else 0.0)
    if key not in _RULES_CACHE:
        _RULES_CACHE[key] = _collect_rules(spark, path)
    return list(_RULES_CACHE[key])


def _collect_rules(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    rows = load_action_rules(spark, path).orderBy("id_acao").collect()
    return [(int(r.id_acao), r.padrao_texto, r.descricao) for r in rows]
