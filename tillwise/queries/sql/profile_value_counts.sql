SELECT column_name, value::INT AS code, count(*) AS n_customers
FROM {purchase_values}
WHERE column_name IN ('genero', 'nivel_educacion', 'id_marca_mode', 'id_marca_max_count')
GROUP BY ALL
