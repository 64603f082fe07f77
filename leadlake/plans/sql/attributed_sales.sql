-- Each sale with its last touch: the latest listing, in the 75 days before it, of a lead with the customer's phone.
SELECT s.id_processo, s.id_cliente, o.data_arremate, s.data_compra, o.id_lances, s.id_sede AS sede_venda,
       CASE WHEN o.id_sede = 1 AND s.id_sede IN (54, 85) THEN s.id_sede ELSE o.id_sede END AS sede_arremate, s.valor, l.telefone1
FROM {recognized_sales} s
JOIN tb_clientes c ON c.id = s.id_cliente
JOIN tb_crm_clientes l ON l.telefone1 = c.telefone1 AND NOT regexp_full_match(l.telefone1, '0*')
JOIN {auction_outcomes} o
  ON o.id_crm = l.id AND o.data_entrada <= s.data_compra AND s.data_compra < o.data_entrada + INTERVAL 75 DAY
WHERE l.id IN (
    -- Leads that entered the funnel: won at auction, not won, or entered by hand.
    SELECT id_cliente FROM tb_crm_log_clientes WHERE data IS NOT NULL AND (lower(acao) LIKE 'lead arrematado por%'
        OR lower(acao) LIKE 'lead não arrematado%' OR lower(acao) LIKE 'cadastro manual feito por %'))
QUALIFY row_number() OVER (PARTITION BY s.id_processo ORDER BY o.data_entrada DESC, o.id_lances DESC, sede_arremate NULLS LAST) = 1
