WITH first_year AS (SELECT * FROM visits WHERE dia_visita <= 364),
earlier AS (WITH visits AS (SELECT * FROM first_year) SELECT id, cluster FROM {assign_segments}),
moves AS (
    SELECT coalesce(earlier.cluster, -1) AS from_cluster, later.cluster AS to_cluster, count(*) AS n_customers
    FROM {assign_segments} later LEFT JOIN earlier USING (id)
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_cluster) AS share FROM moves
