SELECT cluster, column_name, code, count(*) AS n_customers
FROM {assign_segments}
UNPIVOT (code FOR column_name IN (genero, estado_civil, nivel_educacion, ocupacion, id_marca_mode))
GROUP BY cluster, column_name, code
QUALIFY rank() OVER (PARTITION BY cluster, column_name ORDER BY count(*) DESC) = 1
