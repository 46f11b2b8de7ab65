SELECT cluster, id_marca, count(*) AS n, avg(error) AS mean_error, avg(error * error) AS brand_mse, min(mse) AS mse
FROM (SELECT *, avg(error * error) OVER (PARTITION BY cluster) AS mse FROM {estimated_visits} WHERE model_version = 2)
GROUP BY cluster, id_marca
