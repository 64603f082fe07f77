-- Disputed leads with owner, branch, dispute and award dates, price paid and ruling.
WITH log AS (SELECT DISTINCT * FROM tb_crm_log_clientes),
owner AS (
    SELECT u.id AS id_funcionario, lower(u.nome) AS funcionario, s.id AS id_sede, upper(s.sede) AS unidade
    FROM tb_usuarios u JOIN tb_funcao f ON f.id = u.id_grupo JOIN tb_sedes s ON s.id = f.id_sede
),
last_dispute AS (
    SELECT l.id_cliente, l.id, l.data FROM log l
    JOIN (SELECT id_cliente, max(id) AS m FROM log WHERE acao ILIKE '%contest%' GROUP BY id_cliente) d
      ON d.id_cliente = l.id_cliente AND d.m = l.id
),
last_award AS (
    SELECT l.id_cliente, l.acao FROM log l
    JOIN (SELECT id_cliente, max(id) AS m FROM log WHERE acao ILIKE 'lead arrematado%' GROUP BY id_cliente) d
      ON d.id_cliente = l.id_cliente AND d.m = l.id
),
last_ruling AS (
    SELECT l.id_cliente, l.acao FROM log l
    JOIN (SELECT id_cliente, max(id) AS m FROM log WHERE acao ILIKE '%deferi%' GROUP BY id_cliente) d
      ON d.id_cliente = l.id_cliente AND d.m = l.id
),
award_rows AS (SELECT id_cliente, data FROM log WHERE acao ILIKE '%lead arrematado%'),
disputed AS (
    SELECT c.id AS id_lead, upper(c.nome) AS nome, c.telefone1 AS telefone, o.unidade, o.id_sede, o.funcionario,
           o.id_funcionario, r.resultado AS motivo, strftime(d.data, '%d/%m/%Y') AS data_contestacao,
           strftime(aw.data, '%d/%m/%Y') AS data_arremate,
           CASE WHEN strpos(la.acao, 'R$') > 0 THEN TRY_CAST(NULLIF(replace(regexp_replace(
               substr(la.acao, strpos(la.acao, 'R$') + 2), '[^0-9,.]', '', 'g'), ',', '.'), '') AS DECIMAL(10,2))
           END AS valor_final,
           CASE WHEN lr.acao IS NULL THEN 'PENDENTE' WHEN lr.acao ILIKE '%indeferi%' THEN 'INDEFERIDA'
                ELSE 'DEFERIDA' END AS status,
           d.id AS dispute_id
    FROM tb_crm_clientes c
    JOIN owner o ON o.id_funcionario = c.id_usuario
    LEFT JOIN tb_crm_resultado_lead r ON r.id_resultado = c.id_resultado_lead
    JOIN last_dispute d ON d.id_cliente = c.id
    LEFT JOIN last_award la ON la.id_cliente = c.id
    LEFT JOIN last_ruling lr ON lr.id_cliente = c.id
    LEFT JOIN award_rows aw ON aw.id_cliente = c.id
)
SELECT id_lead, nome, telefone, unidade, id_sede, funcionario, id_funcionario, motivo, data_contestacao,
       data_arremate, valor_final, status
FROM disputed ORDER BY dispute_id DESC
