SELECT * FROM {modelling_table} WHERE incidencia_compra = 1 AND id_marca > 0 AND precio_compra IS NOT NULL
