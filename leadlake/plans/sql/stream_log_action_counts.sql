-- Distinct log rows per day and lowest-numbered matching action.
WITH rules(id_acao, padrao) AS (
    -- The log-action rules: id and LIKE pattern over lower-cased text.
    VALUES (1, '%atividade de % registrada por %'), (2, 'etapa alterada por % para %'), (3, 'lead arrematado por%'),
           (4, 'resultado alterado por % para perdido%'), (8, 'resultado alterado por % para conquistado%'),
           (9, 'cadastro manual feito por %'), (10, '%visitou a página da oferta%'),
           (14, '%visitou a página da oferta de novo%'), (15, 'lead não arrematado%'), (22, '% para contestar')
),
log AS (SELECT DISTINCT * FROM tb_crm_log_clientes),
firsts AS (SELECT l.id, min(r.id_acao) AS id_acao FROM log l JOIN rules r ON lower(l.acao) LIKE r.padrao GROUP BY l.id)
SELECT l.data::DATE AS day, coalesce(f.id_acao, 0)::INTEGER AS id_acao, count(*) AS actions
FROM log l LEFT JOIN firsts f ON f.id = l.id
GROUP BY 1, 2
