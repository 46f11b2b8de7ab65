-- The scaling of the (feature, feature_role, value) rows that the enclosing statement names cells.
WITH filled AS (
    SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill_value, coalesce(value, fill_value) AS x
    FROM cells
), spreads AS (
    SELECT feature, feature_role, fill_value,
           CASE feature_role WHEN 'standard' THEN avg(x) WHEN 'normalize' THEN min(x)
                             WHEN 'robust' THEN median(x) ELSE 0 END AS shift,
           CASE feature_role WHEN 'standard' THEN stddev_pop(x) WHEN 'normalize' THEN max(x) - min(x)
                             WHEN 'robust' THEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) ELSE 1 END AS spread
    FROM filled
    GROUP BY feature, feature_role, fill_value
)
SELECT * EXCLUDE (spread), if(spread < 1e-9, 1, spread) AS divisor FROM spreads
