"""Benchmark matches against a search through all windows."""

from __future__ import annotations

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from leadlake.llm import decontamination
from leadlake.llm.decontamination import with_benchmark_matches


def similar_items(text, items):
    """Items with a window of weighted shingle similarity 0.8 in the text, by trying all windows; a shorter text is one."""
    grams = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    words, out = (text or "").lower().split(), set()
    for i, item in items:
        item = (item or "").lower().split()
        want = Counter(grams(item))
        for s in range(max(1, len(words) - len(item) + 1)) if len(item) >= 5 else ():
            own = Counter(grams(words[s:s + len(item)]))
            if sum((own & want).values()) >= 0.8 * sum((own | want).values()):
                out.add(i)
    return out


def test_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 10)
    rnd = random.Random(6)
    word = lambda: f"w{rnd.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rnd.randrange(9, 60)))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "too short"), (33, items[0][1]), (34, "a b " * 12), (35, "x " * 20)]
    texts = [None, "", items[3][1], items[3][1].upper(), "too short", "a b " * 40, "x " * 25]
    for _ in range(120):
        copy = rnd.choice(items[:30])[1].split()
        for _ in range(rnd.randrange(0, 4)):
            k = rnd.randrange(len(copy))
            copy = rnd.choice([copy[:k] + copy[k + 1:], copy[:k] + [word()] + copy[k:], copy[:k] + [word()] + copy[k + 1:],
                               copy[rnd.randrange(3):], copy])
        texts.append("\n".join([word() for _ in range(rnd.randrange(50))] + copy + [word() for _ in range(rnd.randrange(50))]))
    for _, item in items[:30]:  # parts of items, some of them long enough to match
        cut = item.split()
        texts += [" ".join(cut[:-k]) for k in range(1, 10)] + [" ".join(cut[1:-1]), " ".join([*cut[:len(cut) // 2], word(), *cut[len(cut) // 2 + 1:-1]])]
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id long, text string, matches int, matches_0 int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = with_benchmark_matches(docs, bench).collect()
    assert len(rows) == len(texts) and rows[0].matches_0 == 1
    found = 0
    for r in rows:
        want = similar_items(r.text, items)
        assert {m.item_id for m in r.matches} == want, (r.doc_id, want)
        found += len(want)
        for m in r.matches:
            assert m.similarity >= 0.8 and m.start + m.length <= len(r.text.split())
    assert found > 60
    assert with_benchmark_matches(docs, bench.limit(0)).where(F.size("matches") > 0).count() == 0
    assert with_benchmark_matches(docs.limit(0), bench).count() == 0


def test_one_word_repeated(spark):
    """A made-up text of one word, with an item like it everywhere."""
    begin = time.monotonic()
    docs = spark.createDataFrame([(1, "x " * 200_000)], "doc_id long, text string")
    row = with_benchmark_matches(docs, spark.createDataFrame([(1, "x " * 40)], "item_id long, text string")).first()
    assert [m.start for m in row.matches] == list(range(0, 200_000, 40)) and time.monotonic() - begin < 60
