-- Time from winning a lead at auction to the first later action of a person on it, per owner branch and month.
WITH log AS (SELECT DISTINCT * FROM tb_crm_log_clientes WHERE data IS NOT NULL AND id_cliente IS NOT NULL),
awards AS (
    SELECT a.id_cliente, a.data, (
        SELECT min(b.data) FROM log b
        WHERE b.id_cliente = a.id_cliente AND b.data > a.data AND b.id_usuario <> 1
          AND coalesce(lower(b.acao) NOT LIKE '%visitou a página da oferta%', true)) AS answer
    FROM log a WHERE lower(a.acao) LIKE 'lead arrematado por%'
)
SELECT f.id_sede, date_trunc('month', a.data)::DATE AS month, count(*) AS awards, count(a.answer) AS answered,
       count(*) FILTER (WHERE a.answer <= a.data + INTERVAL 24 HOUR) AS answered_24h,
       avg(epoch_us(a.answer) - epoch_us(a.data)) / 3.6e9 AS avg_hours
FROM awards a LEFT JOIN tb_crm_clientes c ON c.id = a.id_cliente
LEFT JOIN tb_usuarios u ON u.id = c.id_usuario LEFT JOIN tb_funcao f ON f.id = u.id_grupo
GROUP BY 1, 2
