WITH last_visits AS (
    SELECT visit_seq, [precio_marca_1, precio_marca_2, precio_marca_3, precio_marca_4, precio_marca_5] AS shelf
    FROM {priced_visits}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY dia_visita DESC, visit_seq DESC) = 1
)
SELECT id, id_marca, visit_seq, cluster, prices, shelf[id_marca] AS shelf_price, prices - unit_cost AS unit_margin
FROM {predict_workflow} JOIN last_visits USING (visit_seq) JOIN {brand_margins} USING (id_marca)
