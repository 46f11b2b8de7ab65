SELECT cluster, feature, count(value) AS n, avg(value) AS mean
FROM {customer_values} JOIN segment_model USING (feature) JOIN {assign_segments} USING (id)
GROUP BY ALL
