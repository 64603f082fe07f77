-- Log rows classified by every matching rule; no match gives (0, 'Outros').
WITH rules(id_acao, padrao, descricao) AS (
    -- The log-action rules: id, LIKE pattern over lower-cased text, label.
    VALUES (1, '%atividade de % registrada por %', 'Atividade registrada'),
           (2, 'etapa alterada por % para %', 'Etapa alterada'),
           (3, 'lead arrematado por%', 'Lead arrematado'),
           (4, 'resultado alterado por % para perdido%', 'Perdido'),
           (8, 'resultado alterado por % para conquistado%', 'Conquistado'),
           (9, 'cadastro manual feito por %', 'Cadastro manual'),
           (10, '%visitou a página da oferta%', 'Visitou página'),
           (14, '%visitou a página da oferta de novo%', 'Revisitou página'),
           (15, 'lead não arrematado%', 'Lead não arrematado'),
           (22, '% para contestar', 'Contestado')
),
log AS (SELECT DISTINCT * FROM tb_crm_log_clientes)
SELECT l.id, l.id_usuario, l.id_cliente AS id_crm_cliente, l.data, l.acao,
       coalesce(r.id_acao, 0)::INTEGER AS id_acao, coalesce(r.descricao, 'Outros') AS descricao_acao
FROM log l LEFT JOIN rules r ON lower(l.acao) LIKE r.padrao
