WITH wide AS (
    SELECT * FROM {customer_values} PIVOT (first(value) FOR feature IN (
        'edad', 'ingreso_anual', 'total_dia_min', 'total_dia_median', 'total_dia_sum', 'dias_ult_visita_max',
        'dias_ult_visita_median', 'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median',
        'dias_ult_compra_full_max', 'dias_ult_compra_full_median', 'precio_compra_max', 'precio_compra_min',
        'precio_compra_median', 'ratio_promo'
    ))
)
SELECT wide.*, cluster FROM wide JOIN {assign_segments} USING (id)
