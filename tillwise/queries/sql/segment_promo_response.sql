SELECT cluster,
       coalesce(1 IN (promo_marca_1, promo_marca_2, promo_marca_3, promo_marca_4, promo_marca_5), false) AS any_promo,
       count(*) AS n_visits, sum(incidencia_compra)::BIGINT AS n_purchases, avg(incidencia_compra) AS purchase_rate,
       sum(incidencia_compra * cantidad)::BIGINT AS units
FROM {modelling_table}
GROUP BY ALL
