SELECT id, id_marca, sum(cantidad)::BIGINT AS cantidad_cum,
       row_number() OVER (PARTITION BY id ORDER BY sum(cantidad) DESC, id_marca) = 1 AS is_top
FROM {complete_visits}
WHERE incidencia_compra = 1
GROUP BY id, id_marca
