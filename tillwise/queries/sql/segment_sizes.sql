SELECT cluster, count(DISTINCT id) AS n_customers, count(id) AS n_visits,
       count(*) FILTER (incidencia_compra = 1) AS n_purchases
FROM (SELECT DISTINCT unnest(range(len(centres)))::INT AS cluster FROM segment_model)
LEFT JOIN {modelling_table} USING (cluster)
GROUP BY cluster
