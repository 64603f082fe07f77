"""Credit, activity, payloads, relationships and lead history against plain calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

import numpy as np
import pytest

from leadlake import jobs
from leadlake.operators.inclusion import find_relationships
from leadlake.plans import activity, credit, history, payloads
from leadlake.sources.raw import RawTables
from support import data_dir, duck


# ---- shared credit -------------------------------------------------------------------------------------

def chance_of_sale(paths, removed="nothing"):
    """The chance that a walk with the paths' steps ends in a sale, by walking it many steps."""
    moves = {}
    for stations, sold in paths:
        for a, b in itertools.pairwise(["start", *stations, "sale" if sold else "none"]):
            moves.setdefault(a, Counter())[b] += 1
    at, sold = {"start": 1.0}, 0.0
    for _ in range(500):
        after = Counter()
        for place, p in at.items():
            for b, n in moves.get(place, {}).items():
                q = p * n / sum(moves[place].values())
                if b == "sale":
                    sold += q
                elif b != "none" and b != removed:
                    after[b] += q
        at = after
    return sold


def test_station_weights_match_a_removal(spark):
    rnd = random.Random(4)
    paths = [(tuple(rnd.choice(["a", "b", "c", None]) for _ in range(rnd.randrange(1, 5))), rnd.random() < 0.4) for _ in range(60)]
    matched, all_listings, n = [], [], 0
    for k, (stations, sold) in enumerate(paths):
        for s in stations:
            n += 1
            when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=n // 3)  # ties go by listing id
            all_listings.append((n, k, s, when))
            if sold:
                matched.append((n, k, s, when, 1000 + k, 10.0))
    listing = "id_lances long, id_crm long, origem_lead string, data_entrada timestamp_ntz"
    rows = credit.shared_sale_credit(spark.createDataFrame(matched, f"{listing}, id_processo long, valor double"),
                                     spark.createDataFrame(all_listings, listing)).collect()
    whole = chance_of_sale(paths)
    weight = {s: 1 - chance_of_sale(paths, removed=s) / whole for s in ("a", "b", "c", None)}
    assert len(rows) == len(matched)
    for r in rows:
        sale = paths[r.id_processo - 1000][0]
        assert r.participacao == pytest.approx(weight[r.origem_lead] / sum(weight[s] for s in sale), rel=1e-6)
        assert r.valor_creditado == pytest.approx(10 * r.participacao)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_sale_is_shared_whole(spark, scale):
    rows = jobs.shared_sale_credit(spark, data_dir(scale)).collect()
    shares = Counter()
    for r in rows:
        shares[r.id_processo] += r.participacao
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    last = {(r.id_processo, r.id_lances) for r in jobs.attributed_sales(spark, data_dir(scale)).collect()}
    assert last <= {(r.id_processo, r.id_lances) for r in rows} and set(shares) == {k for k, _ in last}


# ---- activity ------------------------------------------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spans_from_daily_summaries(spark, scale):
    con = duck(data_dir(scale))
    seen = con.execute("SELECT data::DATE, id_cliente FROM tb_crm_log_clientes WHERE data IS NOT NULL").fetchall()
    bids = con.execute("SELECT DISTINCT ON (id) data_oferta::DATE, valor_oferta::DOUBLE FROM tb_bol_lances_cli WHERE data_oferta IS NOT NULL").fetchall()
    rows = jobs.activity_any_period(spark, data_dir(scale)).collect()
    assert len(rows) == 4 * len({d for d, _ in seen} | {d for d, _ in bids})
    close = 0
    for r in random.Random(1).sample(rows, 300):
        first = r.dia - dt.timedelta(days=r.janela - 1)
        leads = len({x for d, x in seen if first <= d <= r.dia and x is not None})
        offers = sorted(v for d, v in bids if first <= d <= r.dia and v is not None)
        close += abs(r.leads_aprox - leads) <= max(1, 0.05 * leads)
        assert r.lances == len(offers) and (r.oferta_mediana is None) == (not offers)
        if offers:
            low, high = np.searchsorted(offers, r.oferta_mediana, "left"), np.searchsorted(offers, r.oferta_mediana, "right")
            slack = max(1, 0.02 * len(offers))
            assert r.oferta_mediana in offers and low - slack <= len(offers) / 2 <= high + slack
    assert close >= 0.95 * 300


# ---- payloads ------------------------------------------------------------------------------------------

def fields_of(texts):
    values, bodies = Counter(), Counter()

    def walk(x, path, seen):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(x), "number")
        seen[path, kind] += 1
        for name, item in x.items() if kind == "object" else ():
            walk(item, f"{path}.{name}", seen)
        for item in x if kind == "array" else ():
            walk(item, f"{path}[]", seen)

    def refuse(constant):
        raise ValueError(constant)
    for text in texts:
        seen = Counter()
        try:
            walk(json.loads(text, parse_constant=refuse), "$", seen)
        except ValueError:
            seen["$", "invalid"] += 1
        values.update(seen)
        bodies.update(seen.keys())
    return {(*k, n, bodies[k]) for k, n in values.items()}


def test_payload_fields(spark):
    """Made-up bodies with repeated names, several values, cut off texts and paths that read alike."""
    texts = ['{"a":1,"a":"x"}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":', "", " ", "null", "NaN", "0.1", '"x"', '[1,"a",null,true,{"b":[]}]', "{'a':1}",
             "[1]]", "1]", "1}", "1,2", '1,"a":2', '{"é.b":1,"":2,"é":{"b":1}}', ' {"a" : {"c":[[1,2],[]]}} ', '{"A":false}', '[{"x":1},{"x":2.5}]']
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "body string").repartition(3)
    assert {tuple(r) for r in payloads.payload_fields(df).collect()} == fields_of(texts)
    assert payloads.payload_fields(df.limit(0)).count() == 0
    bodies = [r.body for r in RawTables(spark, data_dir("odd")).tb_qualificacao_rds.where("body is not null").collect()]
    assert {tuple(r) for r in jobs.payload_fields(spark, data_dir("odd")).collect()} == fields_of(bodies)


# ---- relationships -------------------------------------------------------------------------------------

def test_relationships_match_all_pairs(spark):
    rnd = random.Random(6)
    tables = {t: spark.createDataFrame([tuple(rnd.choice([None, *range(k)]) for k in (3, 4, 9)) + ("x",) for _ in range(60)] if t != "empty" else [],
                                       "a long, b long, c long, d string") for t in ("one", "two", "empty")}
    columns = {(t, c): [r[c] for r in df.collect() if r[c] is not None] for t, df in tables.items() for c in "abc"}
    want = set()
    for (child, mine), (parent, others) in itertools.permutations(columns.items(), 2):
        found = sum(v in set(others) for v in mine)
        if mine and found >= 0.95 * len(mine):
            want.add((*child, *parent, len(mine), found, len(set(others)), len(set(others) & set(mine))))
    assert {tuple(r) for r in find_relationships(tables).collect()} == want and want


def test_declared_relationships_are_found(spark):
    found = {tuple(r)[:4] for r in jobs.find_relationships(spark, data_dir("sf0.001")).collect()}
    assert {("tb_bol_lances_cli", "id_lance", "tb_bol_lances_grupo", "id"), ("tb_crm_log_clientes", "id_cliente", "tb_crm_clientes", "id"),
            ("tb_usuarios", "id_grupo", "tb_funcao", "id")} <= found


# ---- history -------------------------------------------------------------------------------------------

def test_history_does_not_depend_on_deliveries(spark):
    rnd = random.Random(8)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = [(rnd.randrange(6), rnd.choice(history.FIELDS), day(rnd.randrange(12)), k, rnd.randrange(3)) for k in range(150)]
    want = []
    for lead in range(6):
        best = {}
        for _, field, at, k, value in sorted((c for c in changes if c[0] == lead), key=lambda c: c[3]):
            best[field, at] = value
        state, periods = {f: None for f in history.FIELDS}, []
        for at in sorted({at for _, at in best}):
            state = {f: best.get((f, at), state[f]) for f in history.FIELDS}
            if not periods or periods[-1][1:3] != list(state.values()):
                periods.append([lead, *state.values(), at, None])
        for a, b in itertools.pairwise(periods):
            a[4] = b[3]
        want += map(tuple, periods)
    schema = "id_crm_cliente long, field string, at timestamp_ntz, id long, value long"
    for order in (changes, changes[::-1]):
        known = rows = None
        for batch in (order[:40], order[30:90], order[60:], order[:10]):
            batch = spark.createDataFrame(batch, schema)
            known = spark.createDataFrame(history.merge_changes(known, batch).collect(), schema)
            rows = spark.createDataFrame(history.apply_history(rows, known, batch).collect(),
                                         "id_crm_cliente long, id_usuario long, id_origem long, valid_from timestamp_ntz, valid_to timestamp_ntz")
        assert sorted(map(tuple, rows.collect()), key=lambda r: (r[0], r[3])) == want
