"""Fingerprints and near-duplicate groups against plain loops."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from leadlake.llm import simhash_dedup
from leadlake.llm.simhash_dedup import Tree, fingerprints, links, near_duplicates


def plain_fingerprint(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints, bits):
    """Least index reachable over links of at most ``bits`` bits."""
    out = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= bits and out[i] != out[j]:
                    out[i] = out[j] = min(out[i], out[j])
                    changed = True
    return out


def test_documents_against_plain_loops(spark):
    rnd = random.Random(5)
    texts = [None, "", " \t ", "One", "one two", "ÄÖ A B", "x " * 700]
    for _ in range(40):
        words = [rnd.choice("AaBbcdeé") + str(rnd.randrange(50)) for _ in range(rnd.randrange(1, 400))]
        texts.append(" ".join(words))
        texts.append("\n".join(words[:-1] + ["other"]))
    texts += texts[9:12] + [texts[20]] * 20
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    want = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in near_duplicates(docs.repartition(3)).collect()}
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(texts))] == want
    assert [got[i].component_id for i in range(len(texts))] == components(want, 3)


def test_links_over_many_shards(spark, monkeypatch):
    """Small leaves, so that partners often lie on two sides; a tight cluster that no tree can split."""
    monkeypatch.setattr(simhash_dedup, "LEAF_ROWS", 100)
    monkeypatch.setattr(simhash_dedup, "TREE_SHARE", 1)
    rnd = np.random.default_rng(2)
    base = rnd.integers(0, 2 ** 63, 900, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rnd.choice(64, rnd.integers(1, 6), replace=False))) for _ in base]
    cluster = [base[0] ^ np.uint64(1 << a | 1 << b) for a in range(25) for b in range(25)]
    prints = np.unique(np.concatenate([base, base ^ np.array(flips), np.array(cluster)]))
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    found = {(r.src, r.dst) for r in links(table).collect()}
    at = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in found:
        a, b = top(at[a]), top(at[b])
        parent[max(a, b)] = min(a, b)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(prints))
    while not np.array_equal(new := np.where(near, label[None, :], len(label)).min(axis=1), label):
        label = new
    assert [top(i) for i in range(len(prints))] == label.tolist()
    assert Tree.fit(prints & np.uint64(0xFFFFFFFF), len(prints), 1).near is not None


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "q"), (4, "A b c d"), (4, "A b c d")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r.component_id or 0) for r in near_duplicates(docs).collect()) == [0, 4, 4, 4]
    assert fingerprints(docs.limit(0)).count() == 0
