SELECT cluster, id_marca, (row_number() OVER upwards)::INT AS step_no, precio_compra, cantidad,
       (sum(cantidad) OVER upwards)::BIGINT AS demanda_acum
FROM (SELECT cluster, id_marca, precio_compra, sum(cantidad)::BIGINT AS cantidad FROM {segment_sales} GROUP BY ALL)
WINDOW upwards AS (PARTITION BY cluster, id_marca ORDER BY precio_compra)
