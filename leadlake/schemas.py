"""Declared schemas of the raw tables, as landed by the syncs (every column nullable)."""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "tb_sedes": (
        "id bigint, sede string, cnpj string, id_sede_status int, cep string, data_inicio_contrato date, "
        "data_fim_contrato date, data_inicio_operacao date, data_fim_operacao date, operador bigint, "
        "is_view_bolsa int, id_modelo bigint, data_mudanca_modelo date, id_cliente_bolsa bigint"
    ),
    "tb_funcao": "id bigint, id_padrao bigint, id_sede bigint",
    "tb_usuarios": (
        "id bigint, nome string, cpf string, data_nascimento date, celular string, id_grupo bigint, "
        "email string, email_pessoal string, login string, foto string, status int, data_desativado date, "
        "data_login timestamp_ntz"
    ),
    "tb_crm_clientes": (
        "id bigint, nome string, sexo int, data_nascimento date, cpf string, cnpj string, cep string, "
        "cidade string, bairro string, endereco string, uf string, numero string, telefone1 string, "
        "email string, id_clientes_status bigint, id_clientes_etapas bigint, id_origem bigint, "
        "id_usuario bigint, id_resultado_lead bigint, creatAt timestamp_ntz, updateAt timestamp_ntz, "
        "updateResultadoAt timestamp_ntz, id_rds string"
    ),
    "tb_crm_log_clientes": "id bigint, id_usuario bigint, id_cliente bigint, data timestamp_ntz, acao string",
    "tb_processos": (
        "id bigint, id_cliente bigint, id_servico bigint, ait string, placa string, uf_placa bigint, "
        "id_orgao bigint, status string, id_usuario_responsavel bigint, id_usuario_cadastro bigint, "
        "observacao string, chassi string, renavam string, numero_processamento string, id_nivel bigint, "
        "id_multiplicador bigint, cod_ajuda bigint, data_cadastro timestamp_ntz, instancia string, "
        "id_origem bigint"
    ),
    "tb_processos_tipopgto": (
        "id bigint, id_processo bigint, id_cliente bigint, valor decimal(28,8), data_inicial date, "
        "id_tipopgto bigint, parcelas int"
    ),
    "tb_processos_agrupados": (
        "id bigint, id_cliente bigint, id_processos string, valor_total decimal(19,2), id_meiopgto bigint, "
        "parcelas int, data date, data_cadastro timestamp_ntz"
    ),
    "tb_transacoes": (
        "id bigint, guid string, plataforma string, id_processo bigint, id_agrupamento bigint, "
        "id_tipo_transacao bigint, tipo_transacao string, qtd_parcelas int, valor_transacao decimal(28,8), "
        "valor_transacao_juros decimal(28,8), percentual_juros_cliente decimal(9,4), "
        "id_processo_tipopgto bigint, valor_franqueadora decimal(28,8), valor_liquido_franqueado decimal(28,8), "
        "data_criacao_transacao timestamp_ntz, data_atualizacao timestamp_ntz, status string, "
        "id_plataforma string, data_boleto date, id_sede bigint, id_cliente bigint"
    ),
    "tb_bol_lances_grupo": (
        "id bigint, valor decimal(28,8), timeout_exclusivo timestamp_ntz, timeout timestamp_ntz, "
        "nome_cliente string, telefone string, uf string, cidade string, tipo_lead string, id_status bigint, "
        "id_crm_cliente bigint, score string"
    ),
    "tb_bol_lances": (
        "id bigint, valor decimal(19,2), timeout timestamp_ntz, cidade string, nome_cliente string, "
        "estado string, ci_autuacao string, id_crm bigint, id_lance_grupo bigint"
    ),
    "tb_bol_lances_cli": (
        "id bigint, valor_oferta decimal(28,8), data_oferta timestamp_ntz, id_usuario bigint, id_lance bigint, "
        "id_status bigint"
    ),
    # Raw tables of the same warehouse that some staging views read.
    "tb_clientes": (
        "id bigint, nome string, tipo_pessoa string, sexo int, permissionado int, cpf string, cnpj string, "
        "rg string, cnh string, iduf_cnh bigint, primeira_habilitacao timestamp_ntz, nascimento timestamp_ntz, "
        "profissao string, estado_civil string, cep string, cidade string, bairro string, endereco string, "
        "complemento string, uf string, numero string, telefone1 string, telefone2 string, email string, "
        "como_conheceu string, id_sede bigint, data_cadastro timestamp_ntz, status_termo int, contador int, "
        "validado int, emailvalidado int"
    ),
    "tb_processos_eventos": (
        "id bigint, id_processo bigint, status string, data_limite string, observacoes string, "
        "id_usuario bigint, id_andamento bigint, situacao_evento string, data timestamp_ntz"
    ),
    "tb_crm_servicos_clientes": (
        "id bigint, id_crm_cliente bigint, id_servico bigint, id_usuario bigint, qtd int, valor decimal(19,2), "
        "somatorio decimal(19,2), status int, datacadastro timestamp_ntz"
    ),
    "tb_qualificacao_rds": (
        "id bigint, id_rds string, id_origem bigint, id_regra bigint, tag_bolsa string, sede_alvo bigint, "
        "valor_lance_inicial decimal(19,2), data_criacao timestamp_ntz, body string, observacoes string, "
        "acao_final_formulario string"
    ),
    "tb_servicos": "id bigint, descricao string, id_cat_servico bigint",
    "tb_categoria_servicos": "id bigint, categoria_servico string",
    "tb_perguntas": "codigo string, id_multiplicador bigint, id_nivel bigint",
    "tb_valores": "id_servico bigint, id_multiplicador bigint, id_nivel bigint, valor decimal(19,2)",
    "tb_orgaos": "id bigint, descricao string, abreviacao string, id_estado bigint, id_tipo bigint, status int",
    "origem": "id bigint, descricao string, data_cadastro timestamp_ntz, status int",
    "tb_response_api_fipe": "id bigint, retorno string",
    "niboreceipts": (
        "entryId string, date string, value decimal(28,8), category string, reference string, "
        "identifier string, scheduleId string, description string"
    ),
}


def raw_schema(table: str) -> str:
    """The declared schema of a raw table, as DDL accepted by readers and ``createDataFrame``."""
    return RAW_DDL[table]


def raw_struct(table: str) -> StructType:
    """The declared StructType of a raw table (needs an active session to parse)."""
    return StructType.fromDDL(RAW_DDL[table])
