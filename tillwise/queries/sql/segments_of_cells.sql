-- Scaled features and nearest centre for the (subject, feature, value) rows that the enclosing statement names cells.
WITH scaled AS (
    SELECT subject, feature, (coalesce(value, fill_value) - shift) / divisor AS x, centres
    FROM cells JOIN segment_model USING (feature)
), nearest AS (
    SELECT subject, cluster
    FROM (SELECT subject, x, unnest(centres) AS centre, unnest(range(len(centres)))::INT AS cluster FROM scaled)
    GROUP BY subject, cluster
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY sum(pow(x - centre, 2)), cluster) = 1
), wide AS (
    SELECT * FROM (SELECT subject, feature, x FROM scaled) PIVOT (first(x) FOR feature IN (
        'edad', 'ingreso_anual', 'total_dia_min', 'total_dia_median', 'total_dia_sum', 'dias_ult_visita_max',
        'dias_ult_visita_median', 'dias_ult_compra_max', 'dias_ult_compra_median', 'dias_ult_promo_median',
        'dias_ult_compra_full_max', 'dias_ult_compra_full_median', 'precio_compra_max', 'precio_compra_min',
        'precio_compra_median', 'ratio_promo'
    ))
)
SELECT * FROM wide JOIN nearest USING (subject)
