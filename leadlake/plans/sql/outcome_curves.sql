-- Product-limit estimate of open passages with the three outcomes competing, per entry action and day.
WITH passages AS (
    SELECT acao_entrada, status,
           (epoch_us(coalesce(data_saida, TIMESTAMP '2026-01-01')) - epoch_us(data_entrada)) // 86400000000 AS dia
    FROM {lead_passages_first_exit} WHERE id_crm_cliente IS NOT NULL
),
days AS (SELECT DISTINCT acao_entrada, dia FROM passages WHERE status <> 'Aberto'),
counts AS (
    SELECT d.acao_entrada, d.dia, count(*) AS em_risco, count(*) FILTER (WHERE p.dia = d.dia AND status = 'Perdido') AS p,
           count(*) FILTER (WHERE p.dia = d.dia AND status = 'Conquistado') AS q, count(*) FILTER (WHERE p.dia = d.dia AND status = 'Contestado') AS r
    FROM days d JOIN passages p ON p.acao_entrada IS NOT DISTINCT FROM d.acao_entrada AND p.dia >= d.dia GROUP BY 1, 2
),
open_still AS (SELECT *, product(1 - (p + q + r) / em_risco) OVER w AS aberto FROM counts WINDOW w AS (PARTITION BY acao_entrada ORDER BY dia)),
steps AS (SELECT *, coalesce(lag(aberto) OVER (PARTITION BY acao_entrada ORDER BY dia), 1) / em_risco AS each FROM open_still)
SELECT acao_entrada, dia, em_risco, aberto, sum(each * p) OVER w AS perdido, sum(each * q) OVER w AS conquistado, sum(each * r) OVER w AS contestado
FROM steps WINDOW w AS (PARTITION BY acao_entrada ORDER BY dia)
