-- The profile of the enriched visits that the enclosing statement names kept_visits.
WITH top_brands AS (
    SELECT id, first(id_marca ORDER BY units DESC, id_marca) AS id_marca_max_count
    FROM (SELECT id, id_marca, sum(cantidad) AS units FROM kept_visits WHERE incidencia_compra = 1 GROUP BY ALL)
    GROUP BY id
), modes AS (
    SELECT id, if(count(*) = 1, min(id_marca), NULL) AS only_mode
    FROM (
        SELECT id, id_marca FROM kept_visits GROUP BY id, id_marca
        QUALIFY rank() OVER (PARTITION BY id ORDER BY count(*) DESC) = 1
    )
    GROUP BY id
), last_visits AS (
    SELECT id, genero, estado_civil, edad, nivel_educacion, ingreso_anual, ocupacion, tamanio_ciudad
    FROM kept_visits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY dia_visita DESC, visit_seq DESC) = 1
), totals AS (
    SELECT id,
           max(total_dia) AS total_dia_max, min(total_dia) AS total_dia_min, avg(total_dia) AS total_dia_mean,
           median(total_dia) AS total_dia_median, coalesce(sum(total_dia), 0) AS total_dia_sum,
           sum(incidencia_compra)::BIGINT AS incidencia_compra_sum, sum(compra_promo)::BIGINT AS compra_promo_sum,
           max(dias_ult_visita) AS dias_ult_visita_max, min(dias_ult_visita) AS dias_ult_visita_min,
           median(dias_ult_visita) AS dias_ult_visita_median, avg(dias_ult_visita) AS dias_ult_visita_mean,
           max(dias_ult_compra) AS dias_ult_compra_max, median(dias_ult_compra) AS dias_ult_compra_median,
           max(dias_ult_promo) AS dias_ult_promo_max, median(dias_ult_promo) AS dias_ult_promo_median,
           max(dias_ult_compra_full) AS dias_ult_compra_full_max,
           median(dias_ult_compra_full) AS dias_ult_compra_full_median,
           max(precio_compra) AS precio_compra_max, min(precio_compra) AS precio_compra_min,
           median(precio_compra) AS precio_compra_median
    FROM kept_visits
    GROUP BY id
)
SELECT last_visits.*, totals.* EXCLUDE (id), coalesce(only_mode, id_marca_max_count) AS id_marca_mode,
       id_marca_max_count, compra_promo_sum / incidencia_compra_sum AS ratio_promo
FROM last_visits JOIN totals USING (id) JOIN top_brands USING (id) JOIN modes USING (id)
