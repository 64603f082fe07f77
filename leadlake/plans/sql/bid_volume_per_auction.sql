-- Bids and winning bids per referenced auction.
SELECT id_lance, count(*) AS bids, count(*) FILTER (WHERE id_status = 3) AS winners,
       count(*) * greatest(1, count(*) FILTER (WHERE id_status = 3)) AS total_lances
FROM (SELECT DISTINCT * FROM tb_bol_lances_cli) WHERE id_lance IS NOT NULL GROUP BY id_lance
