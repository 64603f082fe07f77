import math
import random
import re

import pytest

from leadlake.llm.license_scan import PHRASES, TEMPLATES, with_licenses
from leadlake.llm.queries import license_scan


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def scanned(text, templates, phrases, containment):
    words = words_of(text)
    said = sorted((k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(words_of(phrase))] == words_of(phrase))
    held = []
    for template, label in templates.items():
        wanted, step = set(words_of(template)), len(words_of(template))
        for k in range(0, len(words), step):
            block = words[k:k + 2 * step]
            share = len(wanted & set(block)) / len(wanted)
            if len(wanted & set(block)) >= math.ceil(containment * len(wanted) - 1e-9):
                held.append((k, len(block), label, round(share, 9)))
    return len(words), said, sorted(held)


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_all_blocks_match_a_full_comparison(spark, containment):
    rnd = random.Random(7)
    letters = "a b c d e f g h É ß 1 2".split()
    templates = {"a b C, d-e f": "one", "b b g h 1": "two", "É 2": "two", "c": "three"}
    phrases = {"a a": "one", "g h a": "four", "É": "é"}
    texts = [rnd.choice([" ", ". ", "\n"]).join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(500)]
    texts += [None, "", "...", "A" * 10, "a " * 20_000]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "c", "x", 1)] * 2,
                                  "doc_id long, text string, blocks string, n_words int")
    rows = with_licenses(table.repartition(3), templates, phrases, containment).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        got = (row.n_words, sorted(tuple(p) for p in row.phrases),
               sorted((b.start, b.length, b.label, round(b.containment, 9)) for b in row.blocks))
        assert got == scanned("c" if row.doc_id is None else texts[row.doc_id], templates, phrases, containment)
    assert with_licenses(table.limit(0)).count() == 0


def test_every_notice_has_only_its_own_labels(spark):
    """Also with a word lost, and broken into lines."""
    rows = []
    for text, label in TEMPLATES.items():
        rows.append((label, "Some prose before. " * 30 + text.replace(" ", "\n * ", 3) + " and after"))
        if len(set(words_of(text))) > 10:
            rows.append((label, text.replace(" and ", " ", 1)))
    table = spark.createDataFrame(rows, "doc_id string, text string")
    for row in with_licenses(table).collect():
        assert {b.label for b in row.blocks} == {row.doc_id}


def test_report(spark, tmp_path):
    texts = ["Released under the MIT License. Cc-by-NC; under the mit license", "GNU General Public License, version 3.", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r[1:] for r in license_scan(spark, str(tmp_path)).collect()}
    assert rows == {0: (12, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), 1: (6, 0, None, None, "", "gpl-3", 1.0),
                    2: (1, 0, None, None, "", "", 0.0), 3: (0, 0, None, None, "", "", 0.0)}
    assert len(PHRASES) == 3
