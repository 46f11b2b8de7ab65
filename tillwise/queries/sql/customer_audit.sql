SELECT id, count(*) AS n_visits, count(*) FILTER (incidencia_compra = 1) AS n_purchases,
       count(*) FILTER (NOT is_complete) AS n_incomplete,
       count(DISTINCT demographics) FILTER (is_complete) AS n_versions,
       count(*) FILTER (dia_visita < latest_day) AS n_out_of_order,
       bool_or(is_complete AND incidencia_compra = 1) AS has_profile
FROM (
    SELECT *, [genero, estado_civil, edad, nivel_educacion, ingreso_anual, ocupacion] AS demographics,
           list_count(demographics) = 6 AS is_complete,
           max(dia_visita) OVER (PARTITION BY id ORDER BY visit_seq) AS latest_day
    FROM {valid_visits}
)
GROUP BY id
