-- The landed log holds exactly the source rows, repeats included.
SELECT id, id_usuario, id_cliente, data, acao FROM tb_crm_log_clientes
