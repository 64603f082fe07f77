-- Employees having a known role, with the role's standard role and branch.
SELECT u.id, lower(u.nome) AS nome, u.cpf, u.data_nascimento::DATE AS data_nascimento, u.celular, u.id_grupo,
       lower(u.email) AS email, lower(u.email_pessoal) AS email_pessoal, u.login, u.foto,
       CASE WHEN u.status IS NULL THEN NULL ELSE u.status <> 0 END AS status,
       u.data_desativado::DATE AS data_desativado, u.data_login, f.id_padrao, f.id_sede
FROM tb_usuarios u JOIN tb_funcao f ON f.id = u.id_grupo
