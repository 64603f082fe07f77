-- Branches without a name.
SELECT * FROM tb_sedes WHERE sede IS NULL
