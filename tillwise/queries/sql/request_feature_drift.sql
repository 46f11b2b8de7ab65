WITH known AS (
    SELECT feature, avg(value) AS profile_mean, stddev_pop(value) AS profile_std,
           min(value) AS lowest, max(value) AS highest
    FROM {customer_values}
    GROUP BY feature
), sent AS (
    SELECT * FROM {request_values} WHERE endpoint IN ('segment', 'routed')
)
SELECT feature, count(value) AS n_sent, count(endpoint) - count(value) AS n_missing, avg(value) AS sent_mean,
       profile_mean, profile_std, count(*) FILTER (value < lowest - 1e-9 OR value > highest + 1e-9) AS n_outside
FROM {segment_features} LEFT JOIN known USING (feature) LEFT JOIN sent USING (feature)
GROUP BY feature, profile_mean, profile_std
