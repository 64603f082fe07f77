-- Lead dimension: one row per raw lead.
SELECT id AS id_crm_cliente, upper(nome) AS nome,
       CASE sexo WHEN 0 THEN 'M' WHEN 1 THEN 'F' END AS sexo,
       data_nascimento::DATE AS data_nascimento, cpf::VARCHAR AS cpf, cnpj::VARCHAR AS cnpj, cep, cidade, bairro,
       endereco, upper(uf) AS uf, numero, telefone1, upper(email) AS email, "creatAt" AS creatat, id_origem, id_rds
FROM tb_crm_clientes
