SELECT column_name, count(value) AS n, q25, q50, q75, min(value) FILTER (side IS NULL) AS low_whisker,
       max(value) FILTER (side IS NULL) AS high_whisker, count(side) AS n_outliers
FROM {fenced_purchase_values}
GROUP BY ALL
