"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.decontamination import with_benchmark_matches
from leadlake.llm.line_dedup import remove_repeated_lines
from leadlake.llm.packing import bucketed, pack
from leadlake.llm.quality import score, train
from leadlake.llm.simhash_dedup import near_duplicates
from leadlake.llm.storage import unused
from leadlake.session import work_dir

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model accepts. One labelled document in five is left out of its training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    name = unused(docs, "quality_score")
    found = score(docs, train(docs, labels), keep=True, name=name)
    return found.where(F.col(name) >= MIN_QUALITY).drop(name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later occurrences of line windows; those that lose all their lines go."""
    had, names = unused(docs, "had_text"), docs.columns
    kept = remove_repeated_lines(docs.withColumn(had, F.coalesce(F.trim("text") != "", F.lit(False))))
    kept = kept.where(~F.col(had) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*names)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id.

    Rows equal in id and text are one document; one without an id stays only if its group has no other.
    """
    key = unused(docs, "document")
    rows = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))
    least = near_duplicates(rows, id_col=key, shingle=3, max_bits=3).where(F.col(key) == F.col("component_id")).select(key)
    return rows.join(least, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    name = unused(docs, "benchmark_matches")
    return with_benchmark_matches(docs, items, name=name).where(F.coalesce(F.size(name), F.lit(0)) <= 0).drop(name)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 1024 tokens, in buckets of one length."""
    return bucketed(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
