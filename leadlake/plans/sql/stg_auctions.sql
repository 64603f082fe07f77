-- Auctions with rounded value and cased text.
SELECT id, round(valor, 2)::DECIMAL(19,2) AS valor, timeout_exclusivo, timeout, upper(nome_cliente) AS nome_cliente,
       telefone, upper(uf) AS uf, upper(cidade) AS cidade, tipo_lead, id_status, id_crm_cliente, lower(score) AS score
FROM tb_bol_lances_grupo
