-- Transactions with cased identifiers and exact money.
SELECT id, upper(guid) AS guid, lower(plataforma) AS plataforma, id_processo, id_agrupamento, id_tipo_transacao,
       tipo_transacao, qtd_parcelas::INTEGER AS qtd_parcelas, valor_transacao::DECIMAL(28,8) AS valor_transacao,
       valor_transacao_juros::DECIMAL(28,8) AS valor_transacao_juros,
       percentual_juros_cliente::DECIMAL(9,4) AS percentual_juros_cliente, id_processo_tipopgto,
       valor_franqueadora::DECIMAL(28,8) AS valor_franqueadora,
       valor_liquido_franqueado::DECIMAL(28,8) AS valor_liquido_franqueado, data_criacao_transacao,
       data_atualizacao, status, id_plataforma, data_boleto::DATE AS data_boleto, id_sede, id_cliente
FROM tb_transacoes
