SELECT * FROM {purchase_values}
WHERE column_name IN (SELECT feature FROM {segment_features})
   OR column_name IN ('total_dia_max', 'incidencia_compra_sum', 'compra_promo_sum', 'dias_ult_promo_max')
