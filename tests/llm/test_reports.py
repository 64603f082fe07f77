"""The text jobs' own columns, over small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from leadlake.llm import queries

PASSAGE = " ".join(f"p{k}" for k in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(1)
    texts = {k: " ".join(f"w{rnd.randrange(5000)}" for _ in range(rnd.randrange(1, 90))) + ".\n" for k in range(60)}
    texts |= {3: None, 4: "", 5: f"before\n{PASSAGE} after", 6: f"{PASSAGE}\tend", 7: texts[8], 9: "É a"}
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_removed_passages(spark, folder):
    path, texts = folder
    starts = {}
    for k, t in texts.items():
        for i in range(len(words(t)) - 34):
            starts.setdefault(tuple(words(t)[i:i + 35]), []).append((k, i))
    gone = {(k, j) for places in starts.values() if len(places) > 1 for k, i in places for j in range(i, i + 35)}
    rows = {r.doc_id: r for r in queries.substring_dedup(spark, path).collect()}
    assert len(rows) == len(texts) and rows[5].n_removed == 40
    for k, t in texts.items():
        kept = [w for j, w in enumerate(words(t)) if (k, j) not in gone]
        assert (rows[k].n_words, rows[k].n_removed) == (len(words(t)), len(words(t)) - len(kept))
        assert rows[k].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_packed_pieces(spark, folder):
    path, texts = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packing(spark, path).collect()
    for k, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert sum(r.length for r in mine) == len(ids) == mine[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.offset == 0 for r in mine)


def test_scores(spark, folder):
    path, texts = folder
    rows = queries.quality_scores(spark, path).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)


def test_fingerprints(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in queries.simhash_dedup(spark, path).collect()}
    for k, t in texts.items():
        own = [w.translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})) for w in words(t)]
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(len(own) - 2, min(len(own), 1)))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[k].fingerprint == f"{want:016x}"
    assert rows[7].component_id == rows[8].component_id == 7 and rows[4].component_id == 3
