SELECT * FROM {complete_visits} WHERE incidencia_compra = 1 AND tamanio_ciudad IS NOT NULL
