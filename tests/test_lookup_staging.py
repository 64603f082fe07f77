"""Staging views of lookups, payloads and prices on hand-made rows with known results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from leadlake.functions.json import extract_paths
from leadlake.plans import cases, staging
from leadlake.schemas import RAW_DDL


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_DDL[name])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[0]))


NOON = dt.datetime(2024, 2, 29, 12, 30, 1, 5)


def test_lead_services(spark):
    raw = table(spark, "tb_crm_servicos_clientes", [
        (1, 10, 100, 7, 2, D("10.50"), D("21.00"), 1, NOON), (2, None, None, None, None, None, None, None, None)])
    out = staging.stg_lead_services(raw)
    assert out.columns == ["id", "id_crm_cliente", "id_servico", "id_usuario", "qtd", "valor", "valor_total", "status", "data_cadastro"]
    assert rows(out) == [(1, 10, 100, 7, 2, D("10.50"), D("21.00"), 1, NOON), (2, *[None] * 8)]


def test_vehicles(spark):
    # Made-up valuation responses: complete, without details, without a plate, cut off, missing.
    full = {"placa": "ABC1D23", "fipe": [{"valor": "45000.50"}, {"valor": "1"}], "informacoes_veiculo": {
        "marca": "VW", "modelo": "Gol", "ano_modelo": 2019, "uf": "SP", "segmento": "Auto", "municipio": "Santos", "sub_segmento": "Hatch"}}
    texts = [json.dumps(full), '{"placa": "XYZ", "fipe": []}', '{"fipe": [{"valor": "3"}]}', json.dumps(full)[:30], None, '{"placa": "N", "fipe": [{"valor": "n/a"}]}']
    got = {r.placa: r for r in staging.stg_vehicles(table(spark, "tb_response_api_fipe", list(enumerate(texts)))).collect()}
    assert set(got) == {"ABC1D23", "XYZ", "N"}
    assert tuple(got["ABC1D23"]) == ("ABC1D23", "VW", "Gol", D("45000.50000000"), "2019", "SP", "Auto", "Santos", "Hatch")
    assert tuple(got["XYZ"]) == ("XYZ", *[None] * 8) and got["N"].valor is None


def test_receipts(spark):
    raw = table(spark, "niboreceipts", [
        ("a", "2024-02-29", D("10.005"), '{"id": 3, "name": "Multas"}', "r", "i", "s", "d"),
        ("b", "2023-02-29", D("-1.5"), "not json", None, None, None, None), ("c", None, None, None, None, None, None, None)])
    assert rows(staging.stg_receipts(raw)) == [
        ("a", dt.date(2024, 2, 29), D("10.01"), "Multas", "r", "i", "s", "d"),
        ("b", None, D("-1.50"), None, None, None, None, None), ("c", *[None] * 7)]


def test_authorities_and_origins(spark):
    raw = table(spark, "tb_orgaos", [(1, "Departamento de Trânsito", "detran-sp", 26, 1, 1), (2, None, "", None, None, 0)])
    assert rows(staging.stg_authorities(raw)) == [(1, "DEPARTAMENTO DE TRÂNSITO", "DETRAN-SP", 26, 1, 1), (2, None, "", None, None, 0)]
    raw = table(spark, "origem", [(1, "Indicação", NOON, 1), (2, None, None, None)])
    assert rows(staging.stg_origins(raw)) == [(1, "INDICAÇÃO", NOON, 1), (2, None, None, None)]


def test_conversions(spark):
    # Made-up webhook bodies.
    content = {"identificador": "form", "event_identifier": "e", "traffic_source": "ads",
               "__cdp__original_event": {"payload": {"conversion_identifier": "camp", "traffic_campaign": "black"}}}
    body = json.dumps({"leads": [{"tags": ["a", "b"], "last_conversion": {"source": "google", "content": content}}, {"tags": ["z"]}]})
    bodies = [body, '{"leads": []}', body[:40], None, '{"leads": [{"last_conversion": {"source": "x"}}]}']
    raw = table(spark, "tb_qualificacao_rds", [(i, "r", 1, 2, "t", 3, D("1.00"), NOON, b, "o", "a") for i, b in enumerate(bodies)])
    out = staging.stg_conversions(raw)
    fields = list(staging.CONVERSION_PATHS)
    got = {r.id: [r[f] for f in fields] for r in out.collect()}
    assert got[0][1:] == ["google", "form", "e", "ads", "camp", "black"] and json.loads(got[0][0]) == ["a", "b"]
    assert got[4] == [None, "x", *[None] * 5]
    assert all(got[i] == [None] * 7 for i in (1, 2, 3))
    assert [r.body for r in out.orderBy("id").collect()] == bodies


def test_service_tiers_and_labels(spark):
    services = table(spark, "tb_servicos", [(1, "Recurso", 7), (47, "Recurso", 1), (3, "Recurso", 1), (4, "Defesa Embriaguez", 6),
                                            (5, "Embriaguez", 8), (6, "embriaguez", 6), (7, None, None), (48, "x", None), (9, "y", 99)])
    categories = table(spark, "tb_categoria_servicos", [(1, "Simples"), (6, "Especial"), (7, "Plus"), (8, "Outra"), (99, None)])
    got = {r.id: (r.especificacao, r.categorias) for r in cases.stg_services(services, categories).collect()}
    assert got == {1: ("AVA+", "Plus"), 47: ("AVA+", "Simples"), 3: ("AVB", "Simples"), 4: ("AVA", "TE - Embriaguez"),
                   5: ("AVA", "PA - Embriaguez"), 6: ("AVA", "Especial"), 7: ("outros", "Outros"), 48: ("AVA+", "Outros"), 9: ("AVA", "Outros")}


def test_list_prices(spark):
    questions = table(spark, "tb_perguntas", [(" 10 ", 1, 1), ("11", 2, 1), ("x", 1, 1), ("12", 9, 9), (None, 1, 1)])
    prices = table(spark, "tb_valores", [(1, 1, 1, D("100.00")), (1, 1, 1, D("90.00")), (1, 2, 1, D("50.00")), (5, None, None, D("7.00")),
                                         (5, 1, 1, D("8.00")), (6, 1, 1, D("9.00")), (2, 1, 1, D("1.00"))])
    services = table(spark, "tb_servicos", [(1, "a", 2), (2, "b", 2), (5, "c", 2), (6, "d", 1), (7, "e", 2)])
    case = [(1, 1, 10), (2, 2, 11), (3, 1, 12), (4, 5, 10), (5, 6, None), (6, 7, None), (7, None, 10), (8, 1, None)]
    raw = spark.createDataFrame(case, "id long, id_servico long, cod_ajuda long")
    got = {r.id: r.valor_tabelado for r in cases.case_list_price(raw, questions, prices, services).collect()}
    assert got == {1: D("90.00"), 2: D("50.00"), 3: None, 4: D("7.00"), 5: None, 6: None, 7: None, 8: None}


def test_json_paths(spark):
    texts = ['{"a": {"b": [{"c": 1}, {"c": 2}]}, "d": "x"}', '{"a": null, "d": {"e": 1}}', '{"a": {"b": []}}', "{", "", None, "[1]"]
    paths = {"first": ["a", "b", 0, "c"], "second": ["a", "b", 1, "c"], "d": ["d"]}
    found = extract_paths(F.col("t"), paths)
    out = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", *[c.alias(n) for n, c in found.items()])
    assert rows(out) == [(0, "1", "2", "x"), (1, None, None, '{"e":1}'), *[(i, None, None, None) for i in range(2, 7)]]
