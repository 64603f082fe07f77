-- Every value source of each payment-line case.
WITH tokens AS (
    SELECT *, unnest(string_split(id_processos, ',')) AS tok FROM tb_processos_agrupados
),
bundles AS (
    SELECT id, TRY_CAST(trim(tok) AS BIGINT) AS id_processo
    FROM tokens
    WHERE regexp_full_match(trim(tok), '-?[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
lines AS (SELECT * FROM tb_processos_tipopgto WHERE id_processo IS NOT NULL),
legacy AS (
    SELECT id_processo, 'legacy' AS origem_valor, sum(valor) AS valor, 1 AS prio
    FROM lines WHERE id_tipopgto IS NOT NULL AND id_tipopgto <> 767 GROUP BY id_processo
),
direct AS (
    SELECT l.id_processo, 'direct' AS origem_valor, sum(l.valor) AS valor, 2 AS prio
    FROM lines l JOIN tb_transacoes t ON t.id_processo_tipopgto = l.id
    WHERE l.id_tipopgto = 767 GROUP BY l.id_processo
),
bundled AS (
    SELECT id_processo, 'bundled' AS origem_valor, valor, 3 AS prio FROM (
        SELECT l.id_processo, l.valor, row_number() OVER (PARTITION BY l.id_processo ORDER BY l.id) AS rn
        FROM lines l
        WHERE l.id_tipopgto = 767
          AND l.id_processo IN (SELECT b.id_processo FROM bundles b JOIN tb_transacoes t ON t.id_agrupamento = b.id)
    ) WHERE rn = 1
),
cand AS (SELECT * FROM legacy UNION ALL SELECT * FROM direct UNION ALL SELECT * FROM bundled)
SELECT id_processo, origem_valor, valor::DECIMAL(38,8) AS valor FROM cand
