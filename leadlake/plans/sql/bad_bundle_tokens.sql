-- Tokens of bundle lists that cannot be read as case ids, with 1-based positions.
WITH tokens AS (
    SELECT id, unnest(string_split(id_processos, ',')) AS tok,
           unnest(range(1, len(string_split(id_processos, ',')) + 1)) AS position
    FROM tb_processos_agrupados
    WHERE id_processos IS NOT NULL
)
SELECT id, position::INTEGER AS position, tok AS token
FROM tokens
WHERE NOT (regexp_full_match(trim(tok), '-?[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL)
