-- Leads linked transitively by phone, 11-digit tax id or e-mail; cluster is the least lead id.
WITH RECURSIVE keys AS (
    SELECT id,
           CASE WHEN telefone1 IS NOT NULL AND telefone1 <> '' AND NOT regexp_full_match(telefone1, '0+')
                THEN telefone1 END AS k_phone,
           CASE WHEN length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
                THEN regexp_replace(cpf, '[^0-9]', '', 'g') END AS k_cpf,
           CASE WHEN trim(lower(email)) <> '' THEN trim(lower(email)) END AS k_email
    FROM tb_crm_clientes WHERE id IS NOT NULL
),
links AS (
    SELECT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k_phone = b.k_phone
    UNION SELECT a.id, b.id FROM keys a JOIN keys b ON a.k_cpf = b.k_cpf
    UNION SELECT a.id, b.id FROM keys a JOIN keys b ON a.k_email = b.k_email
),
reach(id, other) AS (
    SELECT id, id FROM keys
    UNION
    SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.other
),
clusters AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id)
SELECT c.id, c.cluster_id, s.n AS cluster_size
FROM clusters c JOIN (SELECT cluster_id, count(*) AS n FROM clusters GROUP BY cluster_id) s USING (cluster_id)
