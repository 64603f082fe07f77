-- Auctions, first-exit passages, dispute and credited sales of each lead.
WITH outcomes AS (SELECT * FROM {auction_outcomes}),
won AS (
    SELECT id_crm, count(DISTINCT id_lance_grupo) AS leiloes, count(DISTINCT id_lance_grupo) FILTER (WHERE lead_arrematado) AS arrematados
    FROM outcomes GROUP BY 1
),
funnel AS (SELECT id_crm_cliente, count(*) AS passagens, arg_max(status, ordem_passagem) AS ultimo_status FROM {lead_passages_first_exit} GROUP BY 1),
credited AS (
    SELECT a.id_crm_cliente AS id, count(*) AS vendas, sum(s.valor) AS valor_total
    FROM {attributed_sales} s JOIN tb_bol_lances l ON l.id = s.id_lances JOIN tb_bol_lances_grupo a ON a.id = l.id_lance_grupo
    GROUP BY 1
)
SELECT d.id_crm_cliente, d.nome, d.id_origem, coalesce(w.leiloes, 0) AS leiloes, coalesce(w.arrematados, 0) AS arrematados,
       coalesce(f.passagens, 0) AS passagens, f.ultimo_status,
       d.id_crm_cliente IN (SELECT id_lead FROM {disputed_leads} WHERE id_lead IS NOT NULL) AS contestado,
       coalesce(c.vendas, 0) AS vendas, c.valor_total
FROM {lead_dimension} d LEFT JOIN won w ON w.id_crm = d.id_crm_cliente LEFT JOIN funnel f ON f.id_crm_cliente = d.id_crm_cliente
LEFT JOIN credited c ON c.id = d.id_crm_cliente
