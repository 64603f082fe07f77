-- Auction listings, renamed and cased.
SELECT id, valor::DECIMAL(19,2) AS valor_base, timeout AS data_entrada, upper(cidade) AS cidade,
       upper(nome_cliente) AS nome_cliente, upper(estado) AS uf, lower(ci_autuacao) AS tag, id_crm, id_lance_grupo
FROM tb_bol_lances
