-- Bids, whole-row repeats once, offer rounded half away from zero.
SELECT id, round(valor_oferta, 2)::DECIMAL(19,2) AS valor_oferta, data_oferta, id_usuario, id_lance, id_status
FROM (SELECT DISTINCT * FROM tb_bol_lances_cli)
