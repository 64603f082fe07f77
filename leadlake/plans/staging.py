"""Staging views: raw tables cleaned, typed and cased, one function per view.

Each function takes raw DataFrames and returns a lazy DataFrame; nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.functions.lists import list_tokens, token_as_id
from leadlake.functions.money import round_money
from leadlake.functions.text import decode_sex, to_boolean_flag
from leadlake.operators.patterns import classify_by_patterns


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated whole (a replayed sync) count once."""
    return df.dropDuplicates()


def stg_listings(tb_bol_lances: DataFrame) -> DataFrame:
    """Auction listings: renamed, typed and cased (nothing trimmed)."""
    l = tb_bol_lances
    return l.select(
        "id",
        F.col("valor").cast("decimal(19,2)").alias("valor_base"),
        F.col("timeout").alias("data_entrada"),
        F.upper("cidade").alias("cidade"),
        F.upper("nome_cliente").alias("nome_cliente"),
        F.upper("estado").alias("uf"),
        F.lower("ci_autuacao").alias("tag"),
        "id_crm",
        "id_lance_grupo",
    )


def stg_bids(tb_bol_lances_cli: DataFrame) -> DataFrame:
    """Auction bids, one row per landed bid, offer rounded half away from zero to cents."""
    return distinct_rows(tb_bol_lances_cli).select(
        "id",
        round_money(F.col("valor_oferta")).alias("valor_oferta"),
        "data_oferta",
        "id_usuario",
        "id_lance",
        "id_status",
    )


def stg_auctions(tb_bol_lances_grupo: DataFrame) -> DataFrame:
    """Auctions: rounded value, cased names and places, lower-cased score."""
    return tb_bol_lances_grupo.select(
        "id",
        round_money(F.col("valor")).alias("valor"),
        "timeout_exclusivo",
        "timeout",
        F.upper("nome_cliente").alias("nome_cliente"),
        "telefone",
        F.upper("uf").alias("uf"),
        F.upper("cidade").alias("cidade"),
        "tipo_lead",
        "id_status",
        "id_crm_cliente",
        F.lower("score").alias("score"),
    )


def stg_leads(tb_crm_clientes: DataFrame) -> DataFrame:
    """CRM leads: upper-cased name, state and e-mail, decoded sex, typed dates."""
    c = tb_crm_clientes
    return c.select(
        "id",
        F.upper("nome").alias("nome"),
        decode_sex(F.col("sexo")).alias("sexo"),
        F.col("data_nascimento").cast("date").alias("data_nascimento"),
        "cpf", "cnpj", "cep", "cidade", "bairro", "endereco",
        F.upper("uf").alias("uf"),
        "numero", "telefone1",
        F.upper("email").alias("email"),
        "id_clientes_status", "id_clientes_etapas", "id_origem", "id_usuario", "id_resultado_lead",
        F.col("creatAt").alias("creatat"),
        F.col("updateAt").alias("updateat"),
        F.col("updateResultadoAt").alias("updateresultadoat"),
        "id_rds",
    )


def lead_dimension(leads: DataFrame) -> DataFrame:
    """Current-state lead dimension over the cleaned leads: no filter, deduplication or history."""
    return leads.select(
        F.col("id").alias("id_crm_cliente"),
        "nome", "sexo", "data_nascimento",
        F.col("cpf").cast("string").alias("cpf"),
        F.col("cnpj").cast("string").alias("cnpj"),
        "cep", "cidade", "bairro", "endereco", "uf", "numero", "telefone1", "email", "creatat",
        "id_origem", "id_rds",
    )


BRANCH_COLUMNS = [
    "id", "upper(sede) AS sede", "cnpj", "CAST(id_sede_status AS INT) AS id_sede_status", "cep",
    *[f"CAST({c} AS DATE) AS {c}" for c in ("data_inicio_contrato", "data_fim_contrato", "data_inicio_operacao", "data_fim_operacao")],
    "operador", "CAST(is_view_bolsa AS INT) AS is_view_bolsa", "id_modelo", "CAST(data_mudanca_modelo AS DATE) AS data_mudanca_modelo"]


def stg_branches(tb_sedes: DataFrame) -> DataFrame:
    """Franchise branches: upper-cased name, typed contract and operation dates."""
    return tb_sedes.selectExpr(*BRANCH_COLUMNS)


def stg_users(tb_usuarios: DataFrame, tb_funcao: DataFrame) -> DataFrame:
    """Employees with their role's standard role and branch; employees without a known role are dropped."""
    roles = tb_funcao.select(F.col("id").alias("_role_id"), "id_padrao", "id_sede")
    u = tb_usuarios.join(roles, F.col("id_grupo") == F.col("_role_id"), "inner")
    return u.select(
        "id",
        F.lower("nome").alias("nome"),
        "cpf",
        F.col("data_nascimento").cast("date").alias("data_nascimento"),
        "celular", "id_grupo",
        F.lower("email").alias("email"),
        F.lower("email_pessoal").alias("email_pessoal"),
        "login", "foto",
        to_boolean_flag(F.col("status")).alias("status"),
        F.col("data_desativado").cast("date").alias("data_desativado"),
        F.col("data_login").cast("timestamp_ntz").alias("data_login"),
        "id_padrao", "id_sede",
    )


def stg_transactions(tb_transacoes: DataFrame) -> DataFrame:
    """Payment transactions: cased identifiers, exact money columns, typed times."""
    money = ("valor_transacao", "valor_transacao_juros", "valor_franqueadora", "valor_liquido_franqueado")
    t = tb_transacoes
    return t.select(
        "id",
        F.upper("guid").alias("guid"),
        F.lower("plataforma").alias("plataforma"),
        "id_processo", "id_agrupamento", "id_tipo_transacao", "tipo_transacao",
        F.col("qtd_parcelas").cast("int").alias("qtd_parcelas"),
        F.col("valor_transacao").cast("decimal(28,8)").alias("valor_transacao"),
        F.col("valor_transacao_juros").cast("decimal(28,8)").alias("valor_transacao_juros"),
        F.col("percentual_juros_cliente").cast("decimal(9,4)").alias("percentual_juros_cliente"),
        "id_processo_tipopgto",
        *[F.col(c).cast("decimal(28,8)").alias(c) for c in money[2:]],
        "data_criacao_transacao", "data_atualizacao", "status", "id_plataforma",
        F.col("data_boleto").cast("date").alias("data_boleto"),
        "id_sede", "id_cliente",
    )


def _bundle_tokens(tb_processos_agrupados: DataFrame) -> DataFrame:
    return tb_processos_agrupados.select(
        "*", F.posexplode(list_tokens(F.col("id_processos"))).alias("_pos", "_token"))


def stg_case_bundles(tb_processos_agrupados: DataFrame, strict: bool = False) -> DataFrame:
    """One row per case id listed in a bundle; unreadable tokens give no row (or fail the job with
    ``strict``), repeats stay."""
    exploded = _bundle_tokens(tb_processos_agrupados).withColumn("id_processo", token_as_id(F.col("_token"), strict))
    return exploded.where(F.col("id_processo").isNotNull()).select(
        "id", "id_cliente", "id_processo",
        F.col("valor_total").cast("decimal(19,2)").alias("valor_total"),
        "id_meiopgto",
        F.col("parcelas").cast("int").alias("parcelas"),
        F.col("data").cast("date").alias("data"),
        "data_cadastro",
    )


def bad_bundle_tokens(tb_processos_agrupados: DataFrame) -> DataFrame:
    """Quarantine report: every list token that cannot be read as a case id, with its 1-based position."""
    exploded = _bundle_tokens(tb_processos_agrupados)
    return exploded.where(token_as_id(F.col("_token")).isNull()).select(
        "id", (F.col("_pos") + 1).cast("int").alias("position"), F.col("_token").alias("token"))


def stg_payments(tb_processos_tipopgto: DataFrame, bundles: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Payment lines; a line paid inside a bundle takes the bundle's payment method and instalments.

    A line repeats once per bundle row of its case (a case listed in two bundles gives two rows).
    """
    b = bundles.select(F.col("id_processo").alias("_b_case"), F.col("id_meiopgto").alias("_b_method"),
                       F.col("parcelas").alias("_b_parcelas"))
    joined = tb_processos_tipopgto.join(b, F.col("id_processo") == F.col("_b_case"), "left")
    bundled = F.col("id_tipopgto") == F.lit(rules.bundle_payment_type)
    return joined.select(
        "id", "id_processo", "id_cliente",
        round_money(F.col("valor")).alias("valor"),
        F.col("data_inicial").cast("date").alias("data_inicial"),
        F.when(bundled, F.col("_b_method")).otherwise(F.col("id_tipopgto")).alias("id_tipopgto"),
        F.when(bundled, F.col("_b_parcelas")).otherwise(F.col("parcelas")).cast("int").alias("parcelas"),
    )


def classified_actions(tb_crm_log_clientes: DataFrame, rules: list[tuple[int, str, str]],
                       first_match: bool = False) -> DataFrame:
    """The classified log without its free text: (id, id_usuario, id_crm_cliente, data, id_acao, descricao_acao).

    Rows are classified where they are read and repeated rows are dropped afterwards on these small
    tuples (copies classify alike), so the text never reaches a shuffle. For reports and features that
    do not need ``acao``.
    """
    log = tb_crm_log_clientes.select("id", "id_usuario", F.col("id_cliente").alias("id_crm_cliente"), "data", "acao")
    classified = classify_by_patterns(log, "acao", rules, first_match=first_match)
    return classified.drop("acao").dropDuplicates()


def stg_lead_log(tb_crm_log_clientes: DataFrame, rules: list[tuple[int, str, str]],
                 first_match: bool = False) -> DataFrame:
    """Lead activity log classified against the action rules.

    Repeated rows count once. Every matching rule gives a row (or only the lowest-numbered one with
    ``first_match``); no match or NULL text gives action 0, 'Outros'.
    """
    log = distinct_rows(tb_crm_log_clientes).select(
        "id", "id_usuario", F.col("id_cliente").alias("id_crm_cliente"), "data", "acao")
    return classify_by_patterns(log, "acao", rules, first_match=first_match)


# ---- views over API payloads and small lookups -------------------------------------------------------

VEHICLE_PATHS = {
    "placa": ["placa"],
    "marca": ["informacoes_veiculo", "marca"],
    "modelo": ["informacoes_veiculo", "modelo"],
    "valor": ["fipe", 0, "valor"],
    "anomodelo": ["informacoes_veiculo", "ano_modelo"],
    "uf": ["informacoes_veiculo", "uf"],
    # The source labels are kept as the warehouse has them: chassi holds the segment and renavam the
    # municipality.
    "chassi": ["informacoes_veiculo", "segmento"],
    "renavam": ["informacoes_veiculo", "municipio"],
    "sub_segmento": ["informacoes_veiculo", "sub_segmento"],
}


def stg_vehicles(tb_response_api_fipe: DataFrame) -> DataFrame:
    """Vehicle-valuation responses flattened into nine fields; payloads without a plate are dropped.

    The JSON is parsed once per row; malformed payloads give NULL fields (and so are dropped).
    """
    from leadlake.functions.json import extract_paths

    f = extract_paths(F.col("retorno"), VEHICLE_PATHS)
    out = tb_response_api_fipe.select(*[
        (f[k].try_cast("decimal(28,8)") if k == "valor" else f[k]).alias(k) for k in VEHICLE_PATHS])
    return out.where(F.col("placa").isNotNull())


def stg_receipts(niboreceipts: DataFrame) -> DataFrame:
    """Finance receipts: typed date and amount, category object replaced by its name."""
    from leadlake.functions.json import extract_paths

    name = extract_paths(F.col("category"), {"name": ["name"]})["name"]
    return niboreceipts.select(
        "entryId", F.col("date").try_cast("date").alias("date"),
        F.round(F.col("value").cast("decimal(28,8)"), 2).cast("decimal(19,2)").alias("value"),
        name.alias("namecategory"), "reference", "identifier", "scheduleId", "description")


def stg_authorities(tb_orgaos: DataFrame) -> DataFrame:
    """Traffic authorities with upper-cased description and abbreviation."""
    return tb_orgaos.select("id", F.upper("descricao").alias("descricao"), F.upper("abreviacao").alias("abreviacao"),
                            "id_estado", "id_tipo", "status")


def stg_origins(origem: DataFrame) -> DataFrame:
    """Lead origins with upper-cased description and typed registration time."""
    return origem.select("id", F.upper("descricao").alias("descricao"),
                         F.col("data_cadastro").cast("timestamp_ntz").alias("data_cadastro"), "status")


CONVERSION_PATHS = {
    "tag_rdstation": ["leads", 0, "tags"],
    "utm_source": ["leads", 0, "last_conversion", "source"],
    "identificador": ["leads", 0, "last_conversion", "content", "identificador"],
    "event_identifier": ["leads", 0, "last_conversion", "content", "event_identifier"],
    "traffic_source": ["leads", 0, "last_conversion", "content", "traffic_source"],
    "utm_camping": ["leads", 0, "last_conversion", "content", "__cdp__original_event", "payload",
                    "conversion_identifier"],
    "traffic_campaign": ["leads", 0, "last_conversion", "content", "__cdp__original_event", "payload",
                         "traffic_campaign"],
}


def stg_conversions(tb_qualificacao_rds: DataFrame) -> DataFrame:
    """Marketing-automation webhooks: the body kept, plus seven campaign fields of its first lead."""
    from leadlake.functions.json import extract_paths

    f = extract_paths(F.col("body"), CONVERSION_PATHS)
    return tb_qualificacao_rds.select(
        "id", "id_rds", "id_origem", "id_regra", "tag_bolsa", "sede_alvo", "valor_lance_inicial",
        F.col("data_criacao").cast("timestamp_ntz").alias("data_criacao"), "body",
        *[f[k].alias(k) for k in CONVERSION_PATHS], "observacoes", "acao_final_formulario")


def stg_lead_services(tb_crm_servicos_clientes: DataFrame) -> DataFrame:
    """Services quoted to CRM leads: the total renamed and the registration time typed."""
    s = tb_crm_servicos_clientes
    return s.select("id", "id_crm_cliente", "id_servico", "id_usuario", "qtd", "valor",
                    F.col("somatorio").alias("valor_total"), "status",
                    F.col("datacadastro").cast("timestamp_ntz").alias("data_cadastro"))
