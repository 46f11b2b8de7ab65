WITH sales AS (
    WITH visits AS (SELECT DISTINCT * FROM visit_feed)
    SELECT id, id_marca, ultima_marca_comprada, precio_compra, epoch_us(received_at) AS received_micros
    FROM {priced_visits}
    WHERE incidencia_compra = 1 AND id_marca > 0 AND precio_compra IS NOT NULL
), cases AS (
    SELECT *, 2 AS model_version, cluster AS cluster_no FROM sales JOIN {assign_segments} USING (id)
)
SELECT make_timestamp(received_micros)::DATE AS received_day, cluster, count(*) AS n,
       avg(pow(estimate - precio_compra, 2)) AS mse
FROM {estimates_of_cases}
GROUP BY ALL
