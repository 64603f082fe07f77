"""Staging views on hand-made rows: classification, bundles, payments, users."""

from __future__ import annotations

from decimal import Decimal

from support import frame
from leadlake.plans import staging

# Made-up rules in the shape of the checked-in seed: a prefix, an inner wildcard, a substring, a suffix.
RULES = [(1, "%atividade de % registrada por %", "Atividade"), (3, "lead arrematado por%", "Arrematado"),
         (10, "%visitou a página%", "Visitou"), (14, "%visitou a página de novo%", "Revisitou"),
         (22, "% para contestar", "Contestado")]


def test_classification_rows_per_match(spark):
    # Made-up log lines for the test.
    log = frame(spark, "tb_crm_log_clientes", [
        {"id": 1, "id_cliente": 5, "acao": "Visitou a página de novo"},       # two rules
        {"id": 2, "id_cliente": 5, "acao": "texto qualquer"},                 # no rule
        {"id": 3, "id_cliente": 5, "acao": None},                             # no text
        {"id": 4, "id_cliente": 5, "acao": "LEAD ARREMATADO POR unidade 2"},  # upper case
        {"id": 5, "id_cliente": 5, "acao": " lead arrematado por unidade 2"}, # leading blank
        {"id": 4, "id_cliente": 5, "acao": "LEAD ARREMATADO POR unidade 2"},  # repeated row
        {"id": 6, "id_cliente": 5, "acao": "Lead não arrematado"},
        {"id": 7, "id_cliente": 5, "acao": "Pedido enviado para contestar"},
    ])
    got = sorted((r.id, r.id_acao) for r in staging.stg_lead_log(log, RULES).collect())
    assert got == [(1, 10), (1, 14), (2, 0), (3, 0), (4, 3), (5, 0), (6, 0), (7, 22)]
    first = sorted((r.id, r.id_acao) for r in staging.stg_lead_log(log, RULES, first_match=True).collect())
    assert first == [(1, 10), (2, 0), (3, 0), (4, 3), (5, 0), (6, 0), (7, 22)]


def test_case_bundles_and_bad_tokens(spark):
    b = frame(spark, "tb_processos_agrupados", [
        {"id": 1, "id_processos": "7, 8,7"}, {"id": 2, "id_processos": ""}, {"id": 3, "id_processos": None},
        {"id": 4, "id_processos": "7,,8,x1, 99999999999999999999"}, {"id": 5, "id_processos": "12"},
    ])
    rows = sorted((r.id, r.id_processo) for r in staging.stg_case_bundles(b).collect())
    assert rows == [(1, 7), (1, 7), (1, 8), (4, 7), (4, 8), (5, 12)]
    bad = sorted((r.id, r.position, r.token) for r in staging.bad_bundle_tokens(b).collect())
    assert bad == [(2, 1, ""), (4, 2, ""), (4, 4, "x1"), (4, 5, " 99999999999999999999")]


def test_payments_take_bundle_method(spark):
    lines = frame(spark, "tb_processos_tipopgto", [
        {"id": 1, "id_processo": 7, "valor": Decimal("10.005"), "id_tipopgto": 20, "parcelas": 1},
        {"id": 2, "id_processo": 9, "valor": Decimal("5"), "id_tipopgto": 20, "parcelas": 3},
        {"id": 3, "id_processo": 7, "valor": Decimal("1"), "id_tipopgto": 1, "parcelas": 2},
    ])
    bundles = staging.stg_case_bundles(frame(spark, "tb_processos_agrupados", [
        {"id": 1, "id_processos": "7", "id_meiopgto": 4, "parcelas": 6},
        {"id": 2, "id_processos": "7", "id_meiopgto": 5, "parcelas": 12}]))
    got = sorted((r.id, r.valor, r.id_tipopgto, r.parcelas) for r in staging.stg_payments(lines, bundles).collect())
    assert got == [(1, Decimal("10.01"), 4, 6), (1, Decimal("10.01"), 5, 12), (2, Decimal("5.00"), None, None),
                   (3, Decimal("1.00"), 1, 2), (3, Decimal("1.00"), 1, 2)]


def test_users_need_a_known_role(spark):
    users = frame(spark, "tb_usuarios", [
        {"id": 1, "nome": "ANA", "id_grupo": 10, "status": 0}, {"id": 2, "nome": "Bia", "id_grupo": 99, "status": 1},
        {"id": 3, "nome": "Caio", "id_grupo": None, "status": 1}, {"id": 4, "nome": "Davi", "id_grupo": 10, "status": 7}])
    roles = frame(spark, "tb_funcao", [{"id": 10, "id_padrao": 2, "id_sede": 5}])
    got = sorted((r.id, r.nome, r.status, r.id_sede) for r in staging.stg_users(users, roles).collect())
    assert got == [(1, "ana", False, 5), (4, "davi", True, 5)]
