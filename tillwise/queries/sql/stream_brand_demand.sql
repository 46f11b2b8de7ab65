WITH visits AS {latest_deliveries}
SELECT dia_visita, id_marca, precio_compra, count(*) AS n_purchases, sum(cantidad)::BIGINT AS units
FROM {priced_visits}
WHERE incidencia_compra = 1 AND id_marca > 0 AND precio_compra IS NOT NULL
GROUP BY ALL
