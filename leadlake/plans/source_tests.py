"""Declared tests of the raw tables, run after landing and before marts are published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlake.operators.quality import quality_report
from leadlake.sources.raw import RawTables

# Tables whose id is unique and never null; further columns that are never null; references (child table and
# column, parent table and column).
ID_TABLES = ["tb_sedes", "tb_funcao", "tb_usuarios", "tb_crm_clientes", "tb_crm_log_clientes", "tb_processos",
             "tb_processos_tipopgto", "tb_processos_agrupados", "tb_transacoes", "tb_bol_lances"]
NOT_NULL_EXTRA = [("tb_processos", "id_cliente"), ("tb_processos", "id_servico"), ("tb_sedes", "sede"),
                  ("tb_sedes", "id_sede_status")]
RELATIONSHIPS = [
    ("tb_sedes", "id_cliente_bolsa", "tb_usuarios", "id"),
    ("tb_sedes", "operador", "tb_usuarios", "id"),
    ("tb_bol_lances", "id_crm", "tb_crm_clientes", "id"),
    ("tb_bol_lances", "id_lance_grupo", "tb_bol_lances_grupo", "id"),
    ("tb_bol_lances_grupo", "id", "tb_bol_lances", "id_lance_grupo"),
    ("tb_bol_lances_grupo", "id_crm_cliente", "tb_crm_clientes", "id"),
]

# The same for the lookups, event and marketing tables, which not every installation lands.
OTHER_ID_TABLES = ["tb_processos_eventos", "tb_valores", "tb_response_api_fipe", "tb_categoria_servicos", "tb_perguntas",
                   "tb_crm_resultado_lead", "tb_crm_servicos_clientes", "tb_clientes", "tb_orgaos", "tb_qualificacao_rds",
                   "origem", "tb_servicos"]
OTHER_RELATIONSHIPS = [
    ("tb_processos", "id_cliente", "tb_clientes", "id"),
    ("tb_processos", "id_servico", "tb_servicos", "id"),
    ("tb_processos_eventos", "id_processo", "tb_processos", "id"),
    ("tb_processos_eventos", "id_usuario", "tb_usuarios", "id"),
]


def _report(raw: RawTables, ids: list[str], not_null: list[tuple[str, str]], relationships: list[tuple[str, str, str, str]]) -> DataFrame:
    names = {*ids, *(t for t, _ in not_null), *(r[0] for r in relationships), *(r[2] for r in relationships)}
    tables = {t: raw[t] for t in sorted(names) if raw.has(t)}
    return quality_report(raw.spark, tables, unique=[(t, "id") for t in ids], not_null=[(t, "id") for t in ids] + not_null,
                          relationships=relationships)


def source_quality_report(raw: RawTables) -> DataFrame:
    """Failure counts of the declared tests of the main raw tables."""
    return _report(raw, ID_TABLES, NOT_NULL_EXTRA, RELATIONSHIPS)


def other_source_tests(raw: RawTables) -> DataFrame:
    """Failure counts of the declared tests of all other raw tables."""
    return _report(raw, OTHER_ID_TABLES, [], OTHER_RELATIONSHIPS)
