SELECT column_name, count(value) AS n, quantile_cont(value, 0.9) AS q90
FROM {purchase_values}
WHERE column_name IN (
    'dias_ult_compra_median', 'dias_ult_promo_median', 'dias_ult_compra_full_max', 'dias_ult_compra_full_median',
    'precio_compra_median', 'precio_compra_max', 'precio_compra_min'
)
GROUP BY column_name
