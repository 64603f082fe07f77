-- First paid transaction per case, direct or through a bundle.
WITH tokens AS (
    SELECT *, unnest(string_split(id_processos, ',')) AS tok FROM tb_processos_agrupados
),
bundles AS (
    SELECT id, TRY_CAST(trim(tok) AS BIGINT) AS id_processo
    FROM tokens
    WHERE regexp_full_match(trim(tok), '-?[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
paid AS (SELECT * FROM tb_transacoes WHERE status = 'Pago'),
pays AS (
    SELECT id_processo AS case_id, id AS tx, data_criacao_transacao AS d FROM paid WHERE id_processo IS NOT NULL
    UNION ALL
    SELECT b.id_processo, p.id, p.data_criacao_transacao FROM paid p JOIN bundles b ON b.id = p.id_agrupamento
),
first_paid AS (
    SELECT case_id AS id_processo, min(d) AS data_primeiro_pagamento, count(DISTINCT tx) AS n_pagamentos
    FROM pays GROUP BY case_id
)
SELECT * FROM first_paid
