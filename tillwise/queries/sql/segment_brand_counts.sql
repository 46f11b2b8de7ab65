SELECT cluster, id_marca, count(*) AS n_purchases FROM {modelling_table} WHERE incidencia_compra = 1 GROUP BY ALL
