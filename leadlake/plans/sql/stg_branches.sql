-- Branches with upper-cased name.
SELECT id, upper(sede) AS sede, cnpj, id_sede_status::INTEGER AS id_sede_status, cep,
       data_inicio_contrato::DATE AS data_inicio_contrato, data_fim_contrato::DATE AS data_fim_contrato,
       data_inicio_operacao::DATE AS data_inicio_operacao, data_fim_operacao::DATE AS data_fim_operacao,
       operador, is_view_bolsa::INTEGER AS is_view_bolsa, id_modelo, data_mudanca_modelo::DATE AS data_mudanca_modelo
FROM tb_sedes
