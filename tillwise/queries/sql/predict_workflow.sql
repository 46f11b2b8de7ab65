WITH cases AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS id_marca, 2 AS model_version, cluster AS cluster_no FROM {visit_situations}
)
SELECT visit_seq, e.id_marca, e.id, cluster, estimate AS prices
FROM {valid_visits} v
JOIN {estimates_of_cases} e ON v.id = e.id AND v.ultima_marca_comprada IS NOT DISTINCT FROM e.ultima_marca_comprada
