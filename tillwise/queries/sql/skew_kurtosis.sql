SELECT column_name, count(value) AS n,
       CASE WHEN n >= 3 THEN if(max(value) - min(value) <= 1e-9, 0, skewness(value)) END AS skew,
       CASE WHEN n >= 4 THEN if(max(value) - min(value) <= 1e-9, 0, kurtosis(value)) END AS excess_kurtosis
FROM {purchase_values} JOIN {segment_features} ON column_name = feature
GROUP BY column_name
