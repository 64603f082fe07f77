"""Repeated passages against a direct search through all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlake.llm.substring_dedup import remove_repeated_passages


def direct(texts, window):
    """Kept words and number of words by the definition."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def made_up_texts(rnd, window):
    """Made-up texts: passages of many lengths shared by several texts, copies, loops and odd white space."""
    word = lambda k=2000: rnd.choice(["é", "x", "ß ", "w"]) + str(rnd.randrange(k))
    passages = [[word() for _ in range(window + rnd.choice([-2, -1, 0, 1, 5, 40]))] for _ in range(12)]
    texts = [None, "", " \n", "one", " ".join(["same"] * (window + 3)), " ".join(["a", "b"] * window)]
    for _ in range(120):
        parts = [word() for _ in range(rnd.randrange(0, 90))]
        for _ in range(rnd.randrange(0, 3)):
            parts += rnd.choice(passages) + [word() for _ in range(rnd.randrange(0, 50))]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(parts))
    return texts + texts[20:25] + [texts[30]] * 30


@pytest.mark.parametrize("window", [8, 35])
def test_matches_the_definition(spark, window):
    texts = made_up_texts(random.Random(window), window)
    ids = [*range(len(texts) - 2), None, None]
    docs = spark.createDataFrame(list(zip(ids, texts, texts, texts)), "doc_id long, text string, t string, run string")
    got = remove_repeated_passages(docs.repartition(5), window=window).collect()
    want = direct(texts, window)
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(want)
    assert all((r.n_words, r.n_removed, r.kept_text) == want[r.doc_id] for r in got if r.doc_id is not None)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).select(F.max("n_words")).first()[0] is None
