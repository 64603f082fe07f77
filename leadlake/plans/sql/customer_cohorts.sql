-- Sales by month of the customer's first purchase and months since.
WITH sold AS (SELECT id_cliente, date_trunc('month', data_compra)::DATE AS mes, valor FROM {recognized_sales} WHERE id_cliente IS NOT NULL AND data_compra IS NOT NULL),
placed AS (SELECT *, min(mes) OVER (PARTITION BY id_cliente) AS coorte FROM sold),
sizes AS (SELECT coorte, count(DISTINCT id_cliente) AS clientes_coorte FROM placed GROUP BY 1)
SELECT coorte, date_diff('month', coorte, mes)::INT AS meses, any_value(clientes_coorte) AS clientes_coorte,
       count(DISTINCT id_cliente) AS clientes, count(*) AS vendas, sum(valor) AS valor_total
FROM placed JOIN sizes USING (coorte) GROUP BY 1, 2
