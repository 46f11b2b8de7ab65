WITH defaults AS MATERIALIZED (
    SELECT cluster, coalesce(default_version, lowest) AS model_version
    FROM (SELECT cluster_no AS cluster, min(model_version) AS lowest FROM price_trees WHERE model_version <= 2 GROUP BY 1)
    LEFT JOIN {champion_challenger} USING (cluster)
)
SELECT * FROM (
    WITH visits AS MATERIALIZED {load_visit_files}, cases AS (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS id_marca, cluster AS cluster_no
        FROM {visit_situations} LEFT JOIN defaults USING (cluster)
    )
    SELECT visit_seq, e.id_marca, e.id, cluster, model_version, estimate AS prices
    FROM {valid_visits} v
    JOIN {estimates_of_cases} e ON v.id = e.id AND v.ultima_marca_comprada IS NOT DISTINCT FROM e.ultima_marca_comprada
)
