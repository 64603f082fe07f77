-- Amount read after the first R$ on every award line.
SELECT id, id_cliente AS id_crm_cliente, data,
       CASE WHEN strpos(acao, 'R$') > 0 THEN TRY_CAST(NULLIF(replace(regexp_replace(
           substr(acao, strpos(acao, 'R$') + 2), '[^0-9,.]', '', 'g'), ',', '.'), '') AS DECIMAL(10,2))
       END AS valor
FROM (SELECT DISTINCT * FROM tb_crm_log_clientes)
WHERE lower(acao) LIKE 'lead arrematado%'
