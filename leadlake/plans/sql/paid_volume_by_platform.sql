-- Paid transactions and amounts per platform and month.
SELECT lower(plataforma) AS plataforma, date_trunc('month', data_criacao_transacao)::DATE AS month,
       count(*) AS transactions, sum(valor_transacao)::DECIMAL(38,8) AS valor_transacao_total,
       sum(valor_franqueadora)::DECIMAL(38,8) AS valor_franqueadora_total
FROM tb_transacoes WHERE status = 'Pago'
GROUP BY 1, 2
