-- Open cases whose latest event has a deadline before the reference day.
SELECT count(*) AS qtd_processos_validos
FROM {stg_cases} c
JOIN (SELECT id_processo, arg_max(coalesce(data_limite, ''), (coalesce(data, 'infinity'::TIMESTAMP), id)) AS deadline
      FROM tb_processos_eventos GROUP BY id_processo) e ON e.id_processo = c.id
WHERE c.status IN ('Em Andamento', 'Pendente') AND regexp_full_match(deadline, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(deadline AS DATE) < DATE '2025-07-01'
