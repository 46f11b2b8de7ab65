SELECT visit_seq, id, failed_column IS NULL AS is_valid, failed_column
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'id'
        WHEN dia_visita IS NULL THEN 'dia_visita'
        WHEN coalesce(incidencia_compra, -1) NOT IN (0, 1) THEN 'incidencia_compra'
        WHEN coalesce(id_marca, -1) NOT BETWEEN 0 AND 5 THEN 'id_marca'
        WHEN coalesce(cantidad, -1) < 0 THEN 'cantidad'
    END AS failed_column
    FROM visits
)
