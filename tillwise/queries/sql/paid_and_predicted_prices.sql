SELECT struct_pack(cluster, id_marca, series) AS chart, value
FROM (SELECT *, precio_compra AS actual, estimate AS predicted FROM {estimated_visits})
UNPIVOT (value FOR series IN (actual, predicted))
WHERE model_version = 2 AND incidencia_compra = 1 AND id_marca > 0
