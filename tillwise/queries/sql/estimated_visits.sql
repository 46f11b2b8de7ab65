-- Every labelled visit with the estimate for its own brand under both model versions.
WITH labelled AS (
    SELECT id, id_marca, ultima_marca_comprada, incidencia_compra, precio_compra
    FROM {priced_visits}
    WHERE precio_compra IS NOT NULL
), cases AS (
    SELECT *, unnest([1, 2]) AS model_version, cluster AS cluster_no
    FROM {assign_segments} JOIN (SELECT DISTINCT id, id_marca, ultima_marca_comprada FROM labelled) USING (id)
)
SELECT v.*, cluster, model_version, estimate, estimate - precio_compra AS error
FROM labelled v JOIN {estimates_of_cases} e
  ON v.id = e.id AND v.id_marca = e.id_marca AND v.ultima_marca_comprada IS NOT DISTINCT FROM e.ultima_marca_comprada
