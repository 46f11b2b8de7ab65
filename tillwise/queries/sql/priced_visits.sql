SELECT *,
       [0, precio_marca_1, precio_marca_2, precio_marca_3, precio_marca_4, precio_marca_5][id_marca + 1]
           AS precio_compra,
       precio_compra * cantidad AS total_dia,
       coalesce(cantidad != 0 AND 1 IN (promo_marca_1, promo_marca_2, promo_marca_3, promo_marca_4, promo_marca_5),
                false)::INT AS compra_promo
FROM (
    SELECT * REPLACE (
        if(isfinite(precio_marca_1), precio_marca_1, NULL) AS precio_marca_1,
        if(isfinite(precio_marca_2), precio_marca_2, NULL) AS precio_marca_2,
        if(isfinite(precio_marca_3), precio_marca_3, NULL) AS precio_marca_3,
        if(isfinite(precio_marca_4), precio_marca_4, NULL) AS precio_marca_4,
        if(isfinite(precio_marca_5), precio_marca_5, NULL) AS precio_marca_5
    )
    FROM {valid_visits}
)
