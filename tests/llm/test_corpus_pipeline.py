"""The stages of the corpus pipeline on made-up documents, and all of them on the smallest tables."""

from __future__ import annotations

import corpus_pipeline as pipeline
from support import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, [(5, long), (3, long + " more"), (9, long), (None, long), (7, "other text here"), (7, "other text here"),
                             (8, None), (10, ""), (None, "alone it stands")])
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 8]


def test_documents_without_lines_left_go(spark):
    docs = documents(spark, [(1, "a\nb\nc\nd"), (2, "a\nb\nc"), (3, "x\na\nb\nc"), (4, ""), (5, None)])
    kept = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: ("a\nb\nc\nd", 7), 3: ("x", 1), 4: ("", 0), 5: (None, None)}


def test_benchmark_copies_go(spark):
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").first().text
    docs = documents(spark, [(1, f"before {item} after"), (2, "clean"), (3, None)])
    assert sorted(r.doc_id for r in pipeline.drop_benchmark_copies(spark, docs, folder).collect()) == [2, 3]


def test_all_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert 0 < len(whole) < docs.count() and all(r["sum(length)"] == r.doc_tokens for r in whole)
