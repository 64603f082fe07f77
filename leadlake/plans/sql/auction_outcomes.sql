-- Auction x listing x winning bid, with bid volume and buying branch.
WITH b AS (SELECT DISTINCT * FROM tb_bol_lances_cli),
w AS (SELECT id_lance, id_usuario, round(valor_oferta, 2)::DECIMAL(19,2) AS valor_oferta FROM b WHERE id_status = 3),
v AS (
    SELECT id_lance, count(*) AS bids, count(*) FILTER (WHERE id_status = 3) AS winners
    FROM b WHERE id_lance IS NOT NULL GROUP BY id_lance
),
j AS (
    SELECT a.id AS id_lance_grupo, round(a.valor, 2)::DECIMAL(19,2) AS valor_arremate, a.timeout AS data_arremate,
           a.telefone, a.tipo_lead AS origem_lead, a.id_status, lower(a.score) AS score, a.id_crm_cliente AS id_crm,
           l.id AS id_lances, l.valor::DECIMAL(19,2) AS valor_base, l.timeout AS data_entrada,
           upper(l.cidade) AS cidade, upper(l.nome_cliente) AS nome_cliente, upper(l.estado) AS uf,
           lower(l.ci_autuacao) AS tag, w.valor_oferta, v.bids * greatest(1, v.winners) AS total_lances,
           coalesce(w.id_usuario, 214) AS id_usuario
    FROM tb_bol_lances_grupo a
    LEFT JOIN tb_bol_lances l ON l.id_lance_grupo = a.id
    LEFT JOIN w ON w.id_lance = a.id
    LEFT JOIN v ON v.id_lance = a.id
),
outcomes AS (
    SELECT j.*, j.valor_oferta IS NOT NULL AS lead_arrematado,
           CASE WHEN j.id_usuario = 214 THEN 1 ELSE f.id_sede END AS id_sede
    FROM j LEFT JOIN tb_usuarios u ON u.id = j.id_usuario LEFT JOIN tb_funcao f ON f.id = u.id_grupo
)
SELECT * FROM outcomes
