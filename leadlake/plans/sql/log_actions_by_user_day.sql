-- Actions and distinct leads per author, day and first-matching action.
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
log AS (SELECT DISTINCT * FROM tb_crm_log_clientes),
firsts AS (
    SELECT l.id, min(r.id_acao) AS id_acao
    FROM log l JOIN rules r ON lower(l.acao) LIKE r.padrao
    GROUP BY l.id
)
SELECT l.id_usuario, l.data::DATE AS day, coalesce(f.id_acao, 0)::INTEGER AS id_acao, count(*) AS actions,
       count(DISTINCT l.id_cliente) AS leads
FROM log l LEFT JOIN firsts f ON f.id = l.id
GROUP BY 1, 2, 3
