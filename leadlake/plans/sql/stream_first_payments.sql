-- First direct paid transaction per case.
SELECT id_processo, min(data_criacao_transacao) AS data_primeiro_pagamento, count(*) AS n_pagamentos
FROM tb_transacoes WHERE status = 'Pago' AND id_processo IS NOT NULL
GROUP BY id_processo
