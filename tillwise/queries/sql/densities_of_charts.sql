-- Kernel densities of the (chart, value) rows that the enclosing statement names charts.
WITH grids AS (
    SELECT chart, min(value) AS lowest, max(value) - lowest AS spread,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, unnest(range(200))::INT AS point_no
    FROM charts
    GROUP BY chart
    HAVING max(value) - min(value) >= 1e-9
)
SELECT chart, point_no, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM (SELECT *, lowest + point_no / 199 * spread AS x FROM grids) JOIN charts USING (chart)
GROUP BY chart, point_no, x, bandwidth
