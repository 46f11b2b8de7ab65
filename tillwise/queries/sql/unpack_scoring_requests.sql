WITH records AS (
    SELECT request_id, unnest(range(len(instances)))::INT AS instance_no, endpoint, unnest(instances) AS instance
    FROM {parsed_requests}
), fields AS (
    SELECT request_id, instance_no, name, json_extract(instance, '$."' || name || '"') AS field
    FROM (SELECT *, unnest(json_keys(instance)) AS name FROM records)
), numbers AS (
    SELECT * FROM (SELECT * FROM fields WHERE json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
    PIVOT (first(if(isfinite(field::DOUBLE), field::DOUBLE, NULL)) FOR name IN (
        'edad', 'ingreso_anual', 'total_dia_min', 'total_dia_median', 'total_dia_sum', 'dias_ult_visita_max',
        'dias_ult_visita_median', 'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median',
        'dias_ult_compra_full_max', 'dias_ult_compra_full_median', 'precio_compra_max', 'precio_compra_min',
        'precio_compra_median', 'ratio_promo'
    ))
), codes AS (
    SELECT * FROM (SELECT * FROM fields WHERE json_type(field) IN ('BIGINT', 'UBIGINT'))
    PIVOT (first(try_cast(field AS BIGINT)) FOR name IN (
        'id', 'id_marca', 'ultima_marca_comprada', 'id_marca_mode', 'cluster'
    ))
)
SELECT request_id, instance_no, endpoint, id, numbers.* EXCLUDE (request_id, instance_no),
       try_cast(COLUMNS(['id_marca', 'ultima_marca_comprada', 'id_marca_mode', 'cluster']) AS INT)
FROM records LEFT JOIN numbers USING (request_id, instance_no) LEFT JOIN codes USING (request_id, instance_no)
