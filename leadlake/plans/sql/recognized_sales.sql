-- One recognised sale per case: at registration, at the first payment, or at the earlier of both.
SELECT c.id AS id_processo, c.id_cliente, c.id_servico, c.id_usuario_cadastro, c.id_sede_cadastro AS id_sede,
       least(CASE WHEN at_registration THEN c.data_cadastro END, CASE WHEN at_payment THEN p.data_primeiro_pagamento END) AS data_compra,
       c.id_origem, c.valor_processo AS valor
FROM {stg_cases} c
JOIN tb_sedes b ON b.id = c.id_sede_cadastro
LEFT JOIN {first_paid_transaction} p ON p.id_processo = c.id
CROSS JOIN LATERAL (
    SELECT coalesce((b.id_modelo = 5 OR c.data_cadastro::DATE <= b.data_mudanca_modelo)
                    AND c.status NOT IN ('Cancelado', 'Cancelado Cliente') AND b.id <> 1, false) AS at_registration,
           coalesce(b.id_modelo <> 5 AND p.id_processo IS NOT NULL, false) AS at_payment
)
WHERE at_registration OR at_payment
