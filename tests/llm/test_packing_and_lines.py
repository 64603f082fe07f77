"""Pieces against the tokenizer and back; repeated lines against a plain search."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from leadlake.llm.line_dedup import remove_repeated_lines
from leadlake.llm.packing import bucketed, pack

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_pieces_give_back_the_documents(spark):
    rnd = random.Random(1)
    texts = [None, "", " ", "Hello  world\n\n", "it's 12 о́ 漢字 🙂!!\r\n\t x", "made up <|endoftext|> here", "a" * 3000]
    texts += ["".join(rnd.choice("ab é.,'1\n") for _ in range(rnd.randrange(6000))) for _ in range(30)]
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, ids string")
    rows = pack(docs, FILE, length=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    found = defaultdict(list)
    for r in rows:
        assert r.length <= 256 and r.length.bit_count() == 1 and len(r.ids) == 4 * r.length and r.offset == 0
        found[r.doc_id].append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in zip(ids, texts):
        pieces = sorted(found[i], key=lambda r: r.start)
        got = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(got)}
    assert pack(docs.limit(0), FILE).count() == 0


def test_very_long_runs(spark):
    """Made-up texts that the fast encoder gives up on, next to one with a special token."""
    texts = ["x" + " " * 1_000_000 + "y", "\n" * 1_000_000, "a <|endoftext|>" + "\t" * 1_000_000, "!" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    tokenizer = Tokenizer.from_file(FILE)
    found = defaultdict(bytes)
    for r in sorted(pack(docs, FILE).collect(), key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] += r.ids
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_buckets_hold_pieces_of_one_length(spark, tmp_path):
    docs = spark.createDataFrame([(k, "word " * k) for k in range(60)], "doc_id long, text string")
    pieces = pack(docs, FILE, length=32)
    got = bucketed(pieces, f"{tmp_path}/buckets")
    assert got.columns == pieces.columns and sorted(got.collect()) == sorted(pieces.collect())
    assert sorted(p.name for p in (tmp_path / "buckets").glob("length=*")) == sorted(f"length={1 << k}" for k in range(6))
    assert bucketed(pieces.limit(0)).count() == 0


def test_later_line_windows_go(spark):
    rnd = random.Random(4)
    line = lambda: f"line {rnd.randrange(400)}"
    blocks = [[line() for _ in range(rnd.randrange(2, 7))] for _ in range(8)]
    texts = [None, "", "\n\n", "a\nb", "x\nx\nx\nx\nx", " p\n\nq \nr\ns", "p\nq\nr\n\nt"]
    for _ in range(60):
        parts = [line() for _ in range(rnd.randrange(6))] + rnd.choice(blocks) + [line() for _ in range(rnd.randrange(6))]
        texts.append("\n".join(parts))
    docs = spark.createDataFrame([(i, t, "z", i) for i, t in enumerate(texts)], "doc_id long, text string, marks string, key long")
    seen, want = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        real = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for k in range(len(real) - 2):
            window = tuple(lines[i].strip() for i in real[k:k + 3])
            if window in seen:
                gone |= set(real[k:k + 3])
            seen.add(window)
        want.append(text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    out = remove_repeated_lines(docs.repartition(4))
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(want))
    assert remove_repeated_lines(docs.limit(0)).count() == 0
