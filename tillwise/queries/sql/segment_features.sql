SELECT unnest(features) AS feature, feature_role
FROM (VALUES
    ('impute', ['ratio_promo', 'precio_compra_max', 'precio_compra_min', 'precio_compra_median']),
    ('standard', ['dias_ult_visita_median']),
    ('normalize', ['edad']),
    ('robust', ['ingreso_anual', 'total_dia_min', 'total_dia_median', 'total_dia_sum', 'dias_ult_visita_max',
                'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median',
                'dias_ult_compra_full_max', 'dias_ult_compra_full_median'])
) AS roles(feature_role, features)
