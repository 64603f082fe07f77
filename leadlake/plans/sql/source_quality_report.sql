-- The declared raw-table tests and their failure counts.
SELECT 'unique' AS check_name, 'tb_sedes' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_sedes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_funcao' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_funcao WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_usuarios' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_usuarios WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_crm_clientes' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_crm_clientes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_crm_log_clientes' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_crm_log_clientes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_processos' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_processos WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_processos_tipopgto' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_processos_tipopgto WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_processos_agrupados' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_processos_agrupados WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_transacoes' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_transacoes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique' AS check_name, 'tb_bol_lances' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM tb_bol_lances WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null', 'tb_sedes', 'id', (SELECT count(*) FROM tb_sedes WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_funcao', 'id', (SELECT count(*) FROM tb_funcao WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_usuarios', 'id', (SELECT count(*) FROM tb_usuarios WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_crm_clientes', 'id', (SELECT count(*) FROM tb_crm_clientes WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_crm_log_clientes', 'id', (SELECT count(*) FROM tb_crm_log_clientes WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_processos', 'id', (SELECT count(*) FROM tb_processos WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_processos_tipopgto', 'id', (SELECT count(*) FROM tb_processos_tipopgto WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_processos_agrupados', 'id', (SELECT count(*) FROM tb_processos_agrupados WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_transacoes', 'id', (SELECT count(*) FROM tb_transacoes WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_bol_lances', 'id', (SELECT count(*) FROM tb_bol_lances WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'tb_processos', 'id_cliente', (SELECT count(*) FROM tb_processos WHERE id_cliente IS NULL)
UNION ALL
SELECT 'not_null', 'tb_processos', 'id_servico', (SELECT count(*) FROM tb_processos WHERE id_servico IS NULL)
UNION ALL
SELECT 'not_null', 'tb_sedes', 'sede', (SELECT count(*) FROM tb_sedes WHERE sede IS NULL)
UNION ALL
SELECT 'not_null', 'tb_sedes', 'id_sede_status', (SELECT count(*) FROM tb_sedes WHERE id_sede_status IS NULL)
UNION ALL
SELECT 'relationships', 'tb_sedes', 'id_cliente_bolsa', (SELECT count(*) FROM tb_sedes c WHERE c.id_cliente_bolsa IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_usuarios p WHERE p.id = c.id_cliente_bolsa))
UNION ALL
SELECT 'relationships', 'tb_sedes', 'operador', (SELECT count(*) FROM tb_sedes c WHERE c.operador IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_usuarios p WHERE p.id = c.operador))
UNION ALL
SELECT 'relationships', 'tb_bol_lances', 'id_crm', (SELECT count(*) FROM tb_bol_lances c WHERE c.id_crm IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_crm_clientes p WHERE p.id = c.id_crm))
UNION ALL
SELECT 'relationships', 'tb_bol_lances', 'id_lance_grupo', (SELECT count(*) FROM tb_bol_lances c WHERE c.id_lance_grupo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_bol_lances_grupo p WHERE p.id = c.id_lance_grupo))
UNION ALL
SELECT 'relationships', 'tb_bol_lances_grupo', 'id', (SELECT count(*) FROM tb_bol_lances_grupo c WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_bol_lances p WHERE p.id_lance_grupo = c.id))
UNION ALL
SELECT 'relationships', 'tb_bol_lances_grupo', 'id_crm_cliente', (SELECT count(*) FROM tb_bol_lances_grupo c WHERE c.id_crm_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_crm_clientes p WHERE p.id = c.id_crm_cliente))
