-- CRM leads, cased and decoded.
SELECT id, upper(nome) AS nome,
       CASE sexo WHEN 0 THEN 'M' WHEN 1 THEN 'F' END AS sexo,
       data_nascimento::DATE AS data_nascimento, cpf, cnpj, cep, cidade, bairro, endereco, upper(uf) AS uf, numero,
       telefone1, upper(email) AS email, id_clientes_status, id_clientes_etapas, id_origem, id_usuario,
       id_resultado_lead, "creatAt" AS creatat, "updateAt" AS updateat, "updateResultadoAt" AS updateresultadoat, id_rds
FROM tb_crm_clientes
