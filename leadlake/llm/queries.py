"""Jobs over the text tables: each takes a session and the folder of the tables, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.chat import rotate_perspectives
from leadlake.llm.decontamination import with_benchmark_matches
from leadlake.llm.embedding_dedup import near_duplicate_vectors
from leadlake.llm.html_text import with_main_text
from leadlake.llm.license_scan import with_licenses
from leadlake.llm.line_dedup import remove_repeated_lines
from leadlake.llm.packing import bucketed, pack
from leadlake.llm.periodic_runs import with_runs
from leadlake.llm.quality import score, train
from leadlake.llm.simhash_dedup import near_duplicates
from leadlake.llm.substring_dedup import remove_repeated_passages
from leadlake.llm.warc import find_captures, write_archives, write_index
from leadlake.llm.whitening import whiten
from leadlake.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 words and more that also stand elsewhere in the corpus."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later occurrences of three-line windows, with their lines before and after."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    kept = remove_repeated_lines(docs)
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return kept.select("doc_id", "n_lines", left.alias("n_kept"), "text")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens, one row for each piece."""
    pieces = bucketed(pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of three-word shingles at most three bits apart."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four in five documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, folder, "documents")
    model = train(documents, _table(spark, folder, "labels").where(~held_out))
    found = score(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item or a near copy of one."""
    found = with_benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, looked up by its URL in their capture index and read back."""
    root, pages = work_dir(spark, "web-archive"), _table(spark, folder, "pages")
    write_archives(pages, f"{root}/archives", revisit_bytes=0)
    write_index(spark, f"{root}/archives", f"{root}/index")
    captures = find_captures(spark, f"{root}/index", pages)
    return captures.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                           F.col("kind").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, rendered once for each participant as the assistant."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return with_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or whose notices it holds."""
    found = with_licenses(_table(spark, folder, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    said, held = F.col("phrases.label"), F.col("blocks.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), joined(said).alias("base_labels"), joined(F.concat(said, held)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))


def whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the first 16 principal components, each scaled to variance one.

    Distances that don't fit a 64-bit number are null.
    """
    return whiten(_table(spark, folder, "embeddings"), components=16).withColumn("deviation", F.col("deviation").try_cast("long"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the one with the most periods, and checksums.

    The first checksum covers all runs, the second the text without their repetitions.
    """
    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    found = with_runs(docs).withColumn("top", F.reduce("runs", none, more))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
