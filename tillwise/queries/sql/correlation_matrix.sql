WITH cells AS {measured_purchase_values}
SELECT column_a, column_b, count(x) AS n,
       if(least(max(x) - min(x), max(y) - min(y)) > 1e-9, corr(x, y), NULL) AS correlation
FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (id)
)
GROUP BY column_a, column_b
