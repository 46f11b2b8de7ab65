SELECT cluster, id_marca, sum(cantidad)::BIGINT AS units, sum(precio_compra * cantidad) AS revenue,
       units * unit_cost AS cost, revenue - cost AS margin
FROM {demand_ladder} JOIN {brand_margins} USING (id_marca)
GROUP BY cluster, id_marca, unit_cost
