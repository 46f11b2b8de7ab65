WITH cells AS (SELECT id AS subject, feature, value FROM {customer_values})
SELECT id, genero, estado_civil, s.edad, nivel_educacion, s.ingreso_anual, ocupacion,
       total_dia_max, s.total_dia_min, total_dia_mean, s.total_dia_median, s.total_dia_sum,
       incidencia_compra_sum, compra_promo_sum,
       s.dias_ult_visita_max, dias_ult_visita_min, s.dias_ult_visita_median, dias_ult_visita_mean,
       s.dias_ult_compra_max, s.dias_ult_compra_median, dias_ult_promo_max, s.dias_ult_promo_median,
       s.dias_ult_compra_full_max, s.dias_ult_compra_full_median,
       s.precio_compra_max, s.precio_compra_min, s.precio_compra_median,
       id_marca_mode, id_marca_max_count, s.ratio_promo, cluster
FROM {customer_profile} JOIN {segments_of_cells} s ON subject = id
