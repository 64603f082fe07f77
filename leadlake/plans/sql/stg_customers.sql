-- Customers with the leads that have the same phone.
SELECT c.id, trim(upper(c.nome), ' '), trim(upper(c.tipo_pessoa), ' '), CASE c.sexo WHEN 0 THEN 'M' WHEN 1 THEN 'F' END, c.permissionado,
       c.cpf, c.cnpj, upper(c.rg), CASE WHEN regexp_full_match(c.cnh, '-?[0-9]+') THEN c.cnh END, c.iduf_cnh,
       c.primeira_habilitacao::DATE, c.nascimento::DATE, c.profissao, c.estado_civil,
       CASE WHEN regexp_full_match(c.cep, '-?[0-9]+') THEN TRY_CAST(c.cep AS INT) END, c.cidade, c.bairro, upper(c.endereco),
       upper(c.complemento), upper(c.uf), lower(c.numero), c.telefone1, c.telefone2, lower(c.email), upper(c.como_conheceu),
       c.id_sede, c.data_cadastro, c.status_termo, c.contador, c.validado, c.emailvalidado, l.id AS id_crm
FROM tb_clientes c JOIN tb_crm_clientes l USING (telefone1)
