SELECT *, units * (best_price - unit_cost) AS margin
FROM (
    SELECT cluster, id_marca, precio_compra AS best_price, unit_cost,
           (sum(cantidad) OVER (PARTITION BY cluster, id_marca ORDER BY precio_compra DESC))::BIGINT AS units
    FROM {demand_ladder} JOIN {brand_margins} USING (id_marca)
)
QUALIFY row_number() OVER (PARTITION BY cluster, id_marca ORDER BY margin DESC, best_price) = 1
