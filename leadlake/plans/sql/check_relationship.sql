-- Bids whose auction id has no auction.
SELECT c.id, c.id_lance FROM tb_bol_lances_cli c
WHERE c.id_lance IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_bol_lances_grupo g WHERE g.id = c.id_lance)
