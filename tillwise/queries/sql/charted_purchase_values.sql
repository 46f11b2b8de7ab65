SELECT column_name AS chart, value FROM {purchase_values}
WHERE value IS NOT NULL AND column_name IN (
    'edad', 'ingreso_anual', 'total_dia_max', 'total_dia_min', 'total_dia_sum', 'ratio_promo',
    'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median', 'dias_ult_compra_full_max',
    'dias_ult_compra_full_median', 'precio_compra_median', 'precio_compra_max', 'precio_compra_min'
)
