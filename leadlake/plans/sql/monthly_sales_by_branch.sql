-- Recognised sales per branch and month.
SELECT id_sede, date_trunc('month', data_compra)::DATE AS month, count(*) AS sales, sum(valor)::DECIMAL(38,8) AS valor_total
FROM {recognized_sales}
GROUP BY ALL
