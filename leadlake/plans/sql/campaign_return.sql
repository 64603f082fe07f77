-- Leads, auctioned leads and credited sales per campaign of the lead's latest conversion.
WITH conversions AS (
    SELECT id_rds, CASE WHEN json_valid(body) THEN json_extract_string(
               body, '$.leads[0].last_conversion.content.__cdp__original_event.payload.traffic_campaign') END AS traffic_campaign
    FROM tb_qualificacao_rds WHERE id_rds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_rds ORDER BY data_criacao DESC NULLS LAST, id DESC) = 1
),
credited AS (
    SELECT a.id_crm_cliente AS id, count(*) AS vendas, sum(s.valor) AS valor
    FROM {attributed_sales} s JOIN tb_bol_lances l ON l.id = s.id_lances JOIN tb_bol_lances_grupo a ON a.id = l.id_lance_grupo
    GROUP BY 1
)
SELECT v.traffic_campaign, count(*) AS leads,
       count(*) FILTER (WHERE c.id IN (SELECT id_crm_cliente FROM tb_bol_lances_grupo WHERE id_crm_cliente IS NOT NULL)) AS leiloados,
       coalesce(sum(s.vendas), 0)::BIGINT AS vendas, sum(s.valor) AS valor_total
FROM tb_crm_clientes c JOIN conversions v USING (id_rds) LEFT JOIN credited s ON s.id = c.id
GROUP BY 1
