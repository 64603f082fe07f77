-- Bids, wins and offered value per bidder and month.
SELECT id_usuario, date_trunc('month', data_oferta)::DATE AS month, count(*) AS bids,
       count(*) FILTER (WHERE id_status = 3) AS wins, sum(round(valor_oferta, 2))::DECIMAL(38,2) AS offered
FROM (SELECT DISTINCT * FROM tb_bol_lances_cli) GROUP BY 1, 2
