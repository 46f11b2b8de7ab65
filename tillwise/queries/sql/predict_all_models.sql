WITH cases AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS id_marca
    FROM (SELECT *, 2 AS model_version FROM {visit_situations})
    JOIN (SELECT DISTINCT model_version, cluster_no FROM price_trees) USING (model_version)
)
SELECT visit_seq, e.id_marca, cluster_no AS model_cluster, e.id, cluster, estimate AS prices
FROM {valid_visits} v
JOIN {estimates_of_cases} e ON v.id = e.id AND v.ultima_marca_comprada IS NOT DISTINCT FROM e.ultima_marca_comprada
