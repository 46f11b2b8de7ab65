SELECT incidencia_compra, unnest([1, 2, 3, 4, 5]) AS id_marca,
       unnest([precio_marca_1, precio_marca_2, precio_marca_3, precio_marca_4, precio_marca_5]) AS value
FROM {priced_visits}
