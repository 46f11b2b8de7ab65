WITH roles AS (
    SELECT * FROM {segment_features} UNION ALL VALUES ('dias_ult_visita_min', 'robust'), ('dias_ult_promo_max', 'robust')
), cells AS (
    SELECT * FROM {purchase_values} JOIN roles ON column_name = feature
), scaled AS (
    SELECT id, feature, (coalesce(value, fill_value) - shift) / divisor AS x
    FROM cells JOIN {scaling_of_cells} USING (feature)
), wide AS (
    SELECT * FROM scaled PIVOT (first(x) FOR feature IN (
        'edad', 'ingreso_anual', 'total_dia_min', 'total_dia_median', 'total_dia_sum', 'dias_ult_visita_max',
        'dias_ult_visita_median', 'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median',
        'dias_ult_compra_full_max', 'dias_ult_compra_full_median', 'precio_compra_max', 'precio_compra_min',
        'precio_compra_median', 'ratio_promo', 'dias_ult_visita_min', 'dias_ult_promo_max'
    ))
)
SELECT wide.*, genero, estado_civil, nivel_educacion, ocupacion, id_marca_mode
FROM wide JOIN {purchase_profile} USING (id)
