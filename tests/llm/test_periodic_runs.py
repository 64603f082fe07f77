import hashlib
import random
import re

from leadlake.llm.periodic_runs import with_runs
from leadlake.llm.queries import run_report


def runs_of(words):
    """All runs by trying every period on every stretch of equal words."""
    least = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                least.setdefault((i, j + q), q)
            i = j + 1
    return sorted((lo, hi - lo, q) for (lo, hi), q in least.items())


def kept(words, runs):
    gone = {k for lo, n, q in runs for k in range(lo + q, lo + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    rnd = random.Random(5)
    for _ in range(400):
        words = []
        for _ in range(rnd.randrange(7)):
            words += [rnd.choice("abcé") for _ in range(rnd.randrange(1, 6))] * rnd.randrange(1, 9)
        yield rnd.choice([" ", "\n", " \t "]).join(words)
    yield from ["", " \n ", None, "a" * 5, "x " * 5, "x " * 6, "no break space " * 9, "a b " * 30_000, " ".join(map(str, range(3000))) + " end" * 7]


def test_runs_match_a_search_over_all_periods(spark):
    table = spark.createDataFrame([(k, t, "r", k) for k, t in enumerate(made_up_texts())] + [(None, "z " * 8, "r", 1), (None, "z " * 8, "r", 1)],
                                  "doc_id long, text string, runs string, n_words long")
    rows = with_runs(table.repartition(3)).collect()
    texts = dict(enumerate(made_up_texts()))
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts.get(row.doc_id, "z " * 8) or "")
        want = runs_of(words) if len(words) < 5000 else [(0, len(words), 2)]
        assert (row.n_words, [tuple(r) for r in row.runs], row.kept_text) == (len(words), want, kept(words, want))
    assert with_runs(table.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    texts = {1: "a b " * 5 + "c " * 6 + "d " * 6, 2: "a b c", 3: "x " + "p q r " * 4 + "p"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(table).collect()}
    assert rows[1][1:6] == (3, 10, 6, 1, 6000) and rows[2][1:6] == (0, None, None, None, None) and rows[3][1:6] == (1, 1, 13, 3, 4333)
    for k, text in texts.items():
        runs = runs_of(text.split())
        lines = "".join(f"{lo},{n},{q}\n" for lo, n, q in runs)
        assert rows[k].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert rows[k].collapsed_sha256 == hashlib.sha256(kept(text.split(), runs).encode()).hexdigest()
