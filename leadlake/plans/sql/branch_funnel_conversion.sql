-- First-exit passages per owner branch and month of entry, with the win rate.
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
cls AS (SELECT l.id, l.id_cliente, l.data, r.id_acao, r.descricao FROM log l JOIN rules r ON lower(l.acao) LIKE r.padrao),
en AS (
    SELECT id_cliente AS ld, data AS e_data, id AS e_id, id_acao AS e_rule, descricao AS acao_entrada
    FROM cls WHERE id_acao IN (3, 9, 15) AND data IS NOT NULL
),
ex AS (
    SELECT id_cliente AS ld, data AS x_data, id AS x_id, id_acao AS x_rule,
           CASE id_acao WHEN 4 THEN 'Perdido' WHEN 8 THEN 'Conquistado' WHEN 22 THEN 'Contestado' END AS x_label
    FROM cls WHERE id_acao IN (4, 8, 22) AND data IS NOT NULL
),
firsts AS (
    SELECT * FROM (
        SELECT en.*, ex.x_data, ex.x_label,
               row_number() OVER (PARTITION BY en.ld, en.e_id, en.e_rule ORDER BY ex.x_data, ex.x_id, ex.x_rule) AS k
        FROM en LEFT JOIN ex ON ex.ld = en.ld AND ex.x_data > en.e_data
    ) WHERE k = 1
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY ld ORDER BY e_data, e_id, e_rule) AS rn,
        lead(e_data) OVER (PARTITION BY ld ORDER BY e_data, e_id, e_rule) AS next_e
    FROM firsts
),
passages AS (
    SELECT ld, e_data, coalesce(x_label, 'Aberto') AS status FROM numbered
),
owner_branch AS (
    SELECT c.id AS ld, f.id_sede
    FROM tb_crm_clientes c LEFT JOIN tb_usuarios u ON u.id = c.id_usuario LEFT JOIN tb_funcao f ON f.id = u.id_grupo
),
agg AS (
    SELECT o.id_sede, date_trunc('month', p.e_data)::DATE AS month, count(*) AS passages,
           count(*) FILTER (WHERE status = 'Conquistado') AS won, count(*) FILTER (WHERE status = 'Perdido') AS lost,
           count(*) FILTER (WHERE status = 'Contestado') AS disputed, count(*) FILTER (WHERE status = 'Aberto') AS open
    FROM passages p LEFT JOIN owner_branch o ON o.ld = p.ld
    GROUP BY 1, 2
)
SELECT *, CASE WHEN won + lost > 0 THEN won::DOUBLE / (won + lost) END AS win_rate FROM agg
