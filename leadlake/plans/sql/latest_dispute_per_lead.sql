-- Highest-id dispute log row per lead.
SELECT id_crm_cliente, id, data, acao FROM (
    SELECT id_cliente AS id_crm_cliente, id, data, acao,
           row_number() OVER (PARTITION BY id_cliente ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM tb_crm_log_clientes)
    WHERE lower(acao) LIKE '%contest%' AND id_cliente IS NOT NULL
) WHERE rn = 1
