-- The declared tests of the remaining raw tables; a test of a table that has not been landed has no count.
WITH missing(check_name, table_name, column_name) AS (
    SELECT c, t, 'id' FROM (VALUES ('unique'), ('not_null')) k(c), (VALUES ('tb_valores'), ('tb_response_api_fipe'),
        ('tb_categoria_servicos'), ('tb_perguntas'), ('tb_crm_servicos_clientes'), ('tb_orgaos'), ('origem'), ('tb_servicos')) n(t)
    UNION ALL VALUES ('relationships', 'tb_processos', 'id_servico')
),
ids(t, id) AS (
    SELECT 'tb_processos_eventos', id FROM tb_processos_eventos UNION ALL SELECT 'tb_crm_resultado_lead', id FROM tb_crm_resultado_lead
    UNION ALL SELECT 'tb_clientes', id FROM tb_clientes UNION ALL SELECT 'tb_qualificacao_rds', id FROM tb_qualificacao_rds
),
counts AS (SELECT t, id, count(*) AS n FROM ids GROUP BY 1, 2),
tables(t) AS (VALUES ('tb_processos_eventos'), ('tb_crm_resultado_lead'), ('tb_clientes'), ('tb_qualificacao_rds'))
SELECT *, NULL::BIGINT AS failures FROM missing
UNION ALL SELECT 'unique', t, 'id', (SELECT count(*) FROM counts c WHERE c.t = tables.t AND id IS NOT NULL AND n > 1) FROM tables
UNION ALL SELECT 'not_null', t, 'id', (SELECT count(*) FROM ids i WHERE i.t = tables.t AND id IS NULL) FROM tables
UNION ALL SELECT 'relationships', 'tb_processos', 'id_cliente', count(*) FROM tb_processos
    WHERE id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_clientes p WHERE p.id = id_cliente)
UNION ALL SELECT 'relationships', 'tb_processos_eventos', 'id_processo', count(*) FROM tb_processos_eventos
    WHERE id_processo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_processos p WHERE p.id = id_processo)
UNION ALL SELECT 'relationships', 'tb_processos_eventos', 'id_usuario', count(*) FROM tb_processos_eventos
    WHERE id_usuario IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_usuarios p WHERE p.id = id_usuario)
