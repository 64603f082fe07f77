-- Payment lines, repeated per bundle row of their case; bundle-paid lines take the bundle's method.
WITH tokens AS (
    SELECT *, unnest(string_split(id_processos, ',')) AS tok FROM tb_processos_agrupados
), bundles AS (
    SELECT TRY_CAST(trim(tok) AS BIGINT) AS id_processo, id_meiopgto, parcelas
    FROM tokens
    WHERE regexp_full_match(trim(tok), '-?[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
)
SELECT p.id, p.id_processo, p.id_cliente, round(p.valor, 2)::DECIMAL(19,2) AS valor,
       p.data_inicial::DATE AS data_inicial,
       CASE WHEN p.id_tipopgto = 20 THEN b.id_meiopgto ELSE p.id_tipopgto END AS id_tipopgto,
       (CASE WHEN p.id_tipopgto = 20 THEN b.parcelas ELSE p.parcelas END)::INTEGER AS parcelas
FROM tb_processos_tipopgto p LEFT JOIN bundles b ON b.id_processo = p.id_processo
