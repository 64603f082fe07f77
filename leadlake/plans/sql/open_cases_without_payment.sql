-- Open cases with no paid transaction.
SELECT id, id_cliente, status, id_sede_cadastro, data_cadastro, valor_processo
FROM {stg_cases}
WHERE status IN ('Em Andamento', 'Pendente') AND id NOT IN (SELECT id_processo FROM {first_paid_transaction})
