"""Sentence forms keep their promises on the given log and find made-up ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from leadlake import jobs
from leadlake.sources.raw import RawTables
from leadlake.sources.seeds import action_rules
from support import data_dir


def fits(form, text):
    return re.fullmatch(".*".join(map(re.escape, form.split("%"))), text.lower(), re.S) is not None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forms_of_the_log(spark, scale):
    rules = [(i, re.compile(".*".join(map(re.escape, p.split("%"))), re.S)) for i, p, _ in sorted(action_rules(spark))]
    texts = [r.acao for r in RawTables(spark, data_dir(scale)).tb_crm_log_clientes.distinct().where("acao is not null").collect()]
    rows = {r.modelo: r for r in jobs.log_templates(spark, data_dir(scale)).collect()}
    forms = sorted(rows, key=lambda f: (-len(f.replace("%", "")), f))
    assert len(forms) <= 200 and all(f == f.lower() for f in forms)
    of_text = {t: next(f for f in forms if fits(f, t)) for t in set(texts)}
    assert {f: r.linhas for f, r in rows.items()} == Counter(of_text[t] for t in texts)
    assert sum(r.linhas for f, r in rows.items() if sum(c.isalpha() for c in f) < 3) <= 0.05 * len(texts)
    matched = {t: [i for i, p in rules if p.fullmatch(t.lower())] for t in set(texts)}
    for rule, _ in rules:
        mine = Counter(of_text[t] for t in texts if rule in matched[t])
        if sum(mine.values()) >= max(100, 0.01 * len(texts)):
            assert sum(n for f, n in mine.items() if n >= 0.8 * rows[f].linhas) >= 0.8 * sum(mine.values()), rule
    for f, r in rows.items():
        first = Counter((matched[t] or [0])[0] for t in texts if of_text[t] == f)
        assert r.id_acao == min(first, key=lambda i: (-first[i], i))
