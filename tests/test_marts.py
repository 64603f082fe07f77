"""Marts on hand-made rows: case values, auction outcomes, disputes, sales and overdue cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from support import frame
from leadlake.plans import auctions, cases, disputes, sales, staging

D = Decimal


def case_value(spark, lines, txs, bundles=()):
    pag = frame(spark, "tb_processos_tipopgto", lines)
    tx = frame(spark, "tb_transacoes", txs)
    agr = staging.stg_case_bundles(frame(spark, "tb_processos_agrupados", list(bundles)))
    chosen = cases.chosen_case_value(cases.case_value_candidates(pag, agr, tx)).collect()
    return {r.id_processo: (r.origem_valor, r.valor) for r in chosen}


def test_case_value_rules(spark):
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 1, "valor": D(100)},
                              {"id": 2, "id_processo": 1, "id_tipopgto": 2, "valor": D(50)}], []) == {1: ("legacy", D(150))}
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 767, "valor": D(80)}],
                      [{"id": 1, "id_processo_tipopgto": 1, "status": "Pendente"},
                       {"id": 2, "id_processo_tipopgto": 1, "status": "Pago"}]) == {1: ("direct", D(160))}
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 767, "valor": D(30)},
                              {"id": 2, "id_processo": 1, "id_tipopgto": 767, "valor": D(70)}],
                      [{"id": 1, "id_agrupamento": 9}], [{"id": 9, "id_processos": "1"}]) == {1: ("bundled", D(30))}
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 1, "valor": D(100)},
                              {"id": 2, "id_processo": 1, "id_tipopgto": 767, "valor": D(80)}],
                      [{"id": 1, "id_processo_tipopgto": 2}]) == {1: ("legacy", D(100))}
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 767, "valor": D(80)}], []) == {}
    assert case_value(spark, [{"id": 1, "id_processo": 1, "id_tipopgto": 1, "valor": None}], []) == {1: ("legacy", None)}


def outcome_rows(spark, bids):
    a = staging.stg_auctions(frame(spark, "tb_bol_lances_grupo", [{"id": 1, "valor": D("10.005")}]))
    l = staging.stg_listings(frame(spark, "tb_bol_lances", [{"id": 5, "id_lance_grupo": 1}]))
    b = staging.stg_bids(frame(spark, "tb_bol_lances_cli", bids))
    users = frame(spark, "tb_usuarios", [{"id": 7, "id_grupo": 70}])
    roles = frame(spark, "tb_funcao", [{"id": 70, "id_sede": 33}])
    return auctions.auction_outcomes(a, l, b, users, roles).collect()


def test_auction_outcomes(spark):
    none = outcome_rows(spark, [])
    assert [(r.total_lances, r.id_usuario, r.id_sede, r.lead_arrematado, r.valor_arremate) for r in none] == [
        (None, 214, 1, False, D("10.01"))]
    one = outcome_rows(spark, [{"id": i, "id_lance": 1, "id_usuario": 7, "id_status": 3 if i == 1 else 1,
                                "valor_oferta": D("20.125")} for i in range(1, 4)])
    assert [(r.total_lances, r.id_usuario, r.id_sede, r.valor_oferta) for r in one] == [(3, 7, 33, D("20.13"))]
    two = outcome_rows(spark, [{"id": i, "id_lance": 1, "id_usuario": 7, "id_status": 3 if i < 3 else 1}
                               for i in range(1, 4)])
    assert [r.total_lances for r in two] == [6, 6]


def dispute_rows(spark, texts):
    leads = frame(spark, "tb_crm_clientes", [{"id": 1, "nome": "ana", "id_usuario": 7, "telefone1": "1199"}])
    users = frame(spark, "tb_usuarios", [{"id": 7, "nome": "BIA", "id_grupo": 70}])
    roles = frame(spark, "tb_funcao", [{"id": 70, "id_sede": 3}])
    branches = frame(spark, "tb_sedes", [{"id": 3, "sede": "Centro"}])
    # Made-up log lines for the test.
    log = frame(spark, "tb_crm_log_clientes", [{"id": i, "id_cliente": 1, "data": dt.datetime(2024, 1, i), "acao": t}
                                               for i, t in enumerate(texts, start=1)])
    return disputes.disputed_leads(leads, users, roles, branches, log).collect()


def test_disputed_leads(spark):
    rows = dispute_rows(spark, ["Lead arrematado por unidade 3 no valor de R$ 10,00",
                                "Lead arrematado por unidade 3 no valor de R$ 20,00", "Pedido enviado para contestar"])
    assert [(r.valor_final, r.status, r.unidade, r.funcionario, r.data_contestacao) for r in rows] == [
        (D("20.00"), "PENDENTE", "CENTRO", "bia", "03/01/2024")] * 2
    rows = dispute_rows(spark, ["Pedido enviado para contestar", "Contestação deferida", "Contestação INDEFERIDA"])
    assert [(r.status, r.valor_final, r.data_arremate) for r in rows] == [("INDEFERIDA", None, None)]
    assert dispute_rows(spark, ["Lead arrematado por unidade 3"]) == []


def sale_rows(spark, branch, status, pays=(), registered=dt.datetime(2024, 1, 3, 23)):
    cs = spark.createDataFrame(
        [(1, 10, 1, 5, branch["id"], registered, 1, D(100), status)],
        "id bigint, id_cliente bigint, id_servico bigint, id_usuario_cadastro bigint, id_sede_cadastro bigint, "
        "data_cadastro timestamp_ntz, id_origem bigint, valor_processo decimal(38,8), status string")
    b = staging.stg_branches(frame(spark, "tb_sedes", [branch]))
    tx = frame(spark, "tb_transacoes", [{"id": i, "id_processo": 1, "status": "Pago", "data_criacao_transacao": t}
                                        for i, t in enumerate(pays, start=1)])
    fp = cases.first_paid_transaction(tx, staging.stg_case_bundles(frame(spark, "tb_processos_agrupados", [])))
    return [r.data_compra for r in sales.recognized_sales(cs, b, fp).collect()]


def test_recognized_sales(spark):
    t = dt.datetime
    assert sale_rows(spark, {"id": 4, "id_modelo": 5}, "Em Andamento") == [t(2024, 1, 3, 23)]
    assert sale_rows(spark, {"id": 4, "id_modelo": 5}, "Cancelado", [t(2024, 1, 9)]) == []
    assert sale_rows(spark, {"id": 4, "id_modelo": 2}, "Cancelado", [t(2024, 1, 9), t(2024, 1, 5)]) == [t(2024, 1, 5)]
    assert sale_rows(spark, {"id": 4, "id_modelo": 2, "data_mudanca_modelo": dt.date(2024, 1, 3)}, "Em Andamento",
                     [t(2024, 1, 5)]) == [t(2024, 1, 3, 23)]
    assert sale_rows(spark, {"id": 1, "id_modelo": 5}, "Em Andamento") == []


def test_overdue_cases(spark):
    as_of = dt.date(2000, 1, 1)
    open_cases = spark.createDataFrame([(1, "Em Andamento"), (2, "Pendente"), (3, "Pendente"), (4, "Concluído")],
                                       "id bigint, status string")
    ev = frame(spark, "tb_processos_eventos", [
        {"id": 1, "id_processo": 1, "data": dt.datetime(1999, 1, 1), "data_limite": "1999-12-31"},
        {"id": 2, "id_processo": 2, "data": dt.datetime(1999, 1, 1), "data_limite": "2000-01-01"},
        {"id": 3, "id_processo": 3, "data": dt.datetime(1999, 1, 1), "data_limite": "1999-02-30"},
        {"id": 4, "id_processo": 4, "data": dt.datetime(1999, 1, 1), "data_limite": "1990-01-01"},
    ])
    assert cases.overdue_cases(open_cases, cases.stg_case_events(ev), as_of).collect()[0][0] == 1
    undated_latest = frame(spark, "tb_processos_eventos", [
        {"id": 1, "id_processo": 1, "data": dt.datetime(1999, 1, 1), "data_limite": "1999-06-01"},
        {"id": 2, "id_processo": 1, "data": None, "data_limite": "2001-01-01"}])
    assert cases.overdue_cases(open_cases, cases.stg_case_events(undated_latest), as_of).collect()[0][0] == 0
    empty = frame(spark, "tb_processos_eventos", [])
    assert cases.overdue_cases(open_cases, cases.stg_case_events(empty), as_of).collect()[0][0] == 0


def test_attributed_sales_window_and_branch(spark):
    t = dt.datetime
    listing = t(2024, 1, 10)
    outcomes = spark.createDataFrame(
        [(100, 500, listing, listing, 1), (100, 501, listing, listing, 1)],
        "id_crm bigint, id_lances bigint, data_entrada timestamp_ntz, data_arremate timestamp_ntz, id_sede bigint")
    lead_dim = spark.createDataFrame([(100, "119")], "id_crm_cliente bigint, telefone1 string")
    in_funnel = spark.createDataFrame([(100,)], "id_crm_cliente bigint")
    customers = spark.createDataFrame([(10, "119")], "id bigint, telefone1 string")
    s = spark.createDataFrame(
        [(1, 10, listing, 54, D(1)), (2, 10, listing - dt.timedelta(seconds=1), 54, D(1)),
         (3, 10, listing + dt.timedelta(days=75), 54, D(1)), (4, 10, listing + dt.timedelta(days=3), 7, D(1))],
        "id_processo bigint, id_cliente bigint, data_compra timestamp_ntz, id_sede bigint, valor decimal(38,8)")
    rows = {r.id_processo: r for r in sales.attributed_sales(outcomes, lead_dim, in_funnel, customers, s).collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1].sede_arremate == 54 and rows[4].sede_arremate == 1
    assert rows[1].id_lances == 501
    none = sales.attributed_sales(outcomes, lead_dim, in_funnel.limit(0), customers, s).collect()
    assert none == []


def test_attributed_sales_on_a_shared_phone(spark):
    t = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    n = 300
    outcomes = spark.createDataFrame(
        [(k, k, t(k % 100), t(k % 100), b) for k in range(n) for b in (1, 9)] + [(n, n, t(0), t(0), None)],
        "id_crm bigint, id_lances bigint, data_entrada timestamp_ntz, data_arremate timestamp_ntz, id_sede bigint")
    leads = spark.createDataFrame([(k, "119" if k < n else "000") for k in range(n + 1)], "id_crm_cliente bigint, telefone1 string")
    customers = spark.createDataFrame([(k, "119") for k in range(n)] + [(n, "000")], "id bigint, telefone1 string")
    s = spark.createDataFrame([(k, k, t(k), (54, 7, None)[k % 3], D(1)) for k in range(n + 1)],
                              "id_processo bigint, id_cliente bigint, data_compra timestamp_ntz, id_sede bigint, valor decimal(38,8)")
    got = {r.id_processo: (r.id_lances, r.sede_arremate)
           for r in sales.attributed_sales(outcomes, leads, leads.select("id_crm_cliente"), customers, s).collect()}
    # The latest listing on or before day k is that of day k, or day 99; of the three of one day the highest id counts.
    assert got == {k: (min(k, 99) + 200, 9 if k % 3 == 0 else 1) for k in range(99 + 75)}
