-- One row per readable case id in a bundle list.
WITH tokens AS (
    SELECT *, unnest(string_split(id_processos, ',')) AS tok FROM tb_processos_agrupados
)
SELECT id, id_cliente, TRY_CAST(trim(tok) AS BIGINT) AS id_processo, valor_total::DECIMAL(19,2) AS valor_total,
       id_meiopgto, parcelas::INTEGER AS parcelas, data::DATE AS data, data_cadastro
FROM tokens
WHERE regexp_full_match(trim(tok), '-?[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
