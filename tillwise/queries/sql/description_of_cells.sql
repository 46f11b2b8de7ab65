-- Statistics of the (column_name, value) rows that the enclosing statement names cells.
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM (SELECT column_name, if(isfinite(value), value, NULL) AS value FROM cells)
GROUP BY column_name
