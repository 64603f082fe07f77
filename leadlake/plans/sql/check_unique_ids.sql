-- Log ids that occur in more than one row.
SELECT id, count(*) AS n_records FROM tb_crm_log_clientes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
