"""The line model against enumeration of all labellings, and on made-up documents it hasn't seen."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from leadlake.llm.quality import _chances, line_features, score, train


def test_chances_match_all_labellings():
    rng = np.random.default_rng(1)
    count = np.array([3, 1, 5, 2])
    lean, switch, pairs = rng.normal(size=11), rng.normal(size=(2, 2)), np.zeros((2, 2))
    got = np.empty(11)
    for where, chance in _chances(lean, count, switch, pairs):
        got[where] = chance
    want, both = np.zeros(11), np.zeros((2, 2))
    for first, n in zip(np.cumsum(count) - count, count):
        total, good, seen = 0.0, np.zeros(n), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(n)):
            steps = list(zip(states, states[1:]))
            weight = np.exp(sum(lean[first + i] * s for i, s in enumerate(states)) + sum(switch[a, b] for a, b in steps))
            total += weight
            good += weight * np.array(states)
            for a, b in steps:
                seen[a, b] += weight
        want[first:first + n], both = good / total, both + seen / total
    assert np.allclose(got, want) and np.allclose(pairs, both)


def test_features_of_odd_texts():
    features, size, count = line_features(pa.array([None, "", "\n \n", "A b\n\nc!\n", "x"]))
    assert count.tolist() == [1, 1, 1, 2, 1] and len(features) == len(size) == 6
    assert not features[:3].any() and features[3:].any(axis=1).all()
    assert len(line_features(pa.array([], pa.string()))[2]) == 0


def made_up(rnd, good):
    """A made-up document: plain sentences, or one of them followed by shouted or symbol-laden lines."""
    line = lambda: " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randrange(2, 9))) for _ in range(12)) + "."
    bad = [lambda: line().upper() + "!!", lambda: line().replace(" ", "$$ "), lambda: line().replace(" ", " | ")]
    return "\n".join(line() if good or k == 0 else rnd.choice(bad)() for k in range(rnd.randrange(2, 9)))


def test_training_reads_long_documents_to_their_end(spark):
    """Made-up documents of 300 good lines, half of them with as many bad ones after these."""
    rnd = random.Random(2)
    good = ["\n".join(made_up(rnd, True) for _ in range(60)) for _ in range(40)]
    rows = [(k, t + ("" if k % 2 else "\n" + t.upper().replace(" ", "$$ ")), k % 2) for k, t in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score(docs, train(docs, docs.where("doc_id < 20")), keep=True).where("doc_id >= 20").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in found)


def test_unseen_documents(spark):
    rnd = random.Random(9)
    rows = [(i, made_up(rnd, i % 4 > 0), int(i % 4 > 0), "x") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (401, "", None, "")],
                                 "doc_id long, text string, quality int, score string")
    labels = docs.where("doc_id < 200").select("doc_id", "quality")
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (999, 0)], labels.schema))
    model = train(docs, labels, sample_docs=60)
    found = score(docs, model, keep=True)
    assert found.columns == ["doc_id", "text", "quality", "score"]
    rows = found.collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.quality is not None and r.doc_id >= 200]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in unseen) >= 0.97 * len(unseen)
    nothing = score(docs.limit(0), train(docs, labels.limit(0)))
    assert nothing.count() == 0
