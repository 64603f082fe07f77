"""Funnel passages on a hand-made lead history (entries, exits, ties, late rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from support import frame
from leadlake.plans import funnel, staging
from leadlake.sources.seeds import action_rules

# Made-up log lines in the wording the rule seed classifies.
ENTRY_MANUAL = "Cadastro manual feito por usuário 2 via telefone"
ENTRY_WON = "Lead arrematado por unidade 7 no valor de R$ 45,50"
ENTRY_MISSED = "Lead não arrematado na rodada 3"
LOST = "Resultado alterado por usuário 2 para perdido"
WON = "Resultado alterado por usuário 2 para conquistado"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def history(spark, rows):
    log = frame(spark, "tb_crm_log_clientes",
                [{"id": i, "id_usuario": 2, "id_cliente": lead, "data": t, "acao": text}
                 for i, (lead, t, text) in enumerate(rows, start=1)])
    return staging.stg_lead_log(log, action_rules(spark))


def worked_history(spark):
    return history(spark, [(1, day(1), ENTRY_MANUAL), (1, day(2), LOST), (1, day(3), ENTRY_WON), (1, day(4), WON),
                           (1, day(5), ENTRY_MISSED), (1, day(6), ENTRY_MANUAL)])


def test_pairwise_passages(spark):
    rows = funnel.lead_passages(worked_history(spark)).orderBy("ordem_passagem").collect()
    got = [(r.data_entrada.day, r.data_saida.day if r.data_saida else None, r.ordem_passagem, r.status, r.chave_unica)
           for r in rows]
    assert got == [(1, 2, 1, "Conquistado", "11"), (1, 4, 2, "Conquistado", "12"), (3, 4, 3, "Conquistado", "13"),
                   (5, 6, 4, "Aberto", "14"), (6, None, 5, "Aberto", "15")]


def test_first_exit_passages(spark):
    rows = funnel.lead_passages_first_exit(worked_history(spark)).orderBy("ordem_passagem").collect()
    got = [(r.data_entrada.day, r.data_saida.day if r.data_saida else None, r.status) for r in rows]
    assert got == [(1, 2, "Perdido"), (3, 4, "Conquistado"), (5, 6, "Aberto"), (6, None, "Aberto")]
    assert [r.acao_entrada for r in rows] == ["Cadastro manual", "Lead arrematado", "Lead não arrematado",
                                              "Cadastro manual"]


def test_exit_at_entry_time_does_not_close(spark):
    c = history(spark, [(1, day(1), ENTRY_MANUAL), (1, day(1), LOST), (1, day(3), WON)])
    for build in (funnel.lead_passages, funnel.lead_passages_first_exit):
        rows = build(c).collect()
        assert [(r.data_saida.day, r.status) for r in rows] == [(3, "Conquistado")]


def test_undated_entries_are_dropped_and_keys_collide(spark):
    c = history(spark, [(1, day(1), ENTRY_MANUAL)] * 11 + [(1, None, ENTRY_MANUAL), (11, day(2), ENTRY_MANUAL)])
    rows = funnel.lead_passages(c).collect()
    assert len(rows) == 12
    keys = [r.chave_unica for r in rows]
    assert keys.count("111") == 2  # lead 1 ordinal 11 and lead 11 ordinal 1


def test_result_does_not_depend_on_partitioning(spark):
    c = worked_history(spark)
    a = sorted(tuple(r) for r in funnel.lead_passages(c).collect())
    b = sorted(tuple(r) for r in funnel.lead_passages(c.repartition(7)).collect())
    assert a == b


def brute_passages(events):
    """The pairwise passages of one lead by the definition: events are (time, id, rule, kind, label)."""
    entries = sorted(e for e in events if e[3] == 0)
    exits = sorted(e for e in events if e[3] == 1)
    pairs = []
    for e in entries:
        later = [x for x in exits if x[0] > e[0]]
        pairs += [(e, x) for x in later] or [(e, None)]
    out = []
    for i, (e, x) in enumerate(pairs):
        rest = [p[1] for p in pairs[i:] if p[1] is not None]
        nxt = pairs[i + 1][0][0] if i + 1 < len(pairs) else None
        exit_time = min((r[0] for r in rest), default=None)
        out.append((e[0], exit_time if exit_time is not None else nxt, i + 1,
                    min((r[4] for r in rest), default="Aberto")))
    return out


def brute_first_exit(events):
    entries = sorted(e for e in events if e[3] == 0)
    exits = sorted(e for e in events if e[3] == 1)
    out = []
    for i, e in enumerate(entries):
        first = next((x for x in exits if x[0] > e[0]), None)
        nxt = entries[i + 1][0] if i + 1 < len(entries) else None
        out.append((e[0], first[0] if first else nxt, i + 1, first[4] if first else "Aberto"))
    return out


@pytest.mark.parametrize("moments", [60, 1])
def test_busy_lead_across_slices_matches_definition(spark, moments):
    import random

    rnd = random.Random(11)
    texts = {3: ENTRY_WON, 9: ENTRY_MANUAL, 15: ENTRY_MISSED, 4: LOST, 8: WON}
    labels = {4: "Perdido", 8: "Conquistado"}
    rows, events = [], []
    # One busy lead over many days and hours, with repeated times (ties within and across rules), or all at once.
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 40)) for _ in range(moments)]
    for i in range(1, 301):
        rule = rnd.choice([3, 9, 15, 4, 8])
        t = rnd.choice(times)
        rows.append((7, t, texts[rule]))
        events.append((t, i, rule, 0 if rule in (3, 9, 15) else 1, labels.get(rule)))
    c = history(spark, rows)

    def by_ordinal(items):
        return sorted(items, key=lambda r: r[2])

    want_pairs = by_ordinal(brute_passages(events))
    want_first = by_ordinal(brute_first_exit(events))
    for slices in (None, 1, 7, 50):
        got = by_ordinal((r.data_entrada, r.data_saida, r.ordem_passagem, r.status)
                         for r in funnel.lead_passages(c, slices=slices).collect())
        assert got == want_pairs
        got_first = by_ordinal((r.data_entrada, r.data_saida, r.ordem_passagem, r.status)
                               for r in funnel.lead_passages_first_exit(c, slices=slices).collect())
        assert got_first == want_first


def test_long_and_short_leads_match_definition_together(spark, monkeypatch):
    """Leads of one, few and many actions, and entries without a lead, give the same passages whether or not they are sliced."""
    rows = [(lead, i, day(1) + dt.timedelta(minutes=(i * 7 + lead * 3) % 11), (3, 4, 9, 8, 15, 22)[(i * i + lead) % 6])
            for lead, n in ((1, 1), (2, 4), (3, 6), (4, 30), (5, 5)) for i in range(n)]
    rows += [(None, 100 + i, day(1) + dt.timedelta(minutes=i % 3), (3, 4, 9)[i % 3]) for i in range(9)]
    actions = spark.createDataFrame([(*r, f"label {r[3]}") for r in rows],
                                    "id_crm_cliente long, id long, data timestamp_ntz, id_acao int, descricao_acao string")
    for plan in (funnel.lead_passages, funnel.lead_passages_first_exit):
        sliced = sorted(map(str, plan(actions, slices=5).collect()))
        for limit in (0, 5, 1000):
            monkeypatch.setattr(funnel, "LONG_LEAD", limit)
            assert sorted(map(str, plan(actions).collect())) == sliced


def test_short_leads_move_once_and_texts_are_lowered_once(spark):
    log = spark.createDataFrame([(1, 7, day(1), ENTRY_WON), (2, 7, day(2), LOST)],
                                "id long, id_cliente long, data timestamp_ntz, acao string")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    actions = funnel.dated_actions(log, action_rules(spark))
    assert plan(actions).count("lower(") == 1
    passages = funnel.lead_passages(actions)
    assert "Join" not in plan(passages) and passages.count() == 1
