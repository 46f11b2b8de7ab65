WITH modes AS (
    SELECT column_name, code
    FROM visits UNPIVOT (
        code FOR column_name IN (genero, estado_civil, nivel_educacion, ocupacion, id_marca, ultima_marca_comprada)
    )
    GROUP BY column_name, code
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) = 1
)
SELECT visit_seq,
       coalesce(genero, fill['genero']) AS genero,
       coalesce(estado_civil, fill['estado_civil']) AS estado_civil,
       coalesce(nivel_educacion, fill['nivel_educacion']) AS nivel_educacion,
       coalesce(ocupacion, fill['ocupacion']) AS ocupacion,
       coalesce(id_marca, fill['id_marca']) AS id_marca,
       coalesce(ultima_marca_comprada, fill['ultima_marca_comprada']) AS ultima_marca_comprada
FROM (SELECT *, (SELECT map(list(column_name), list(code)) FROM modes) AS fill FROM visits)
