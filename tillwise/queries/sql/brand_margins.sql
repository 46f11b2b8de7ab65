SELECT id_marca, avg(value) AS mean_price, 0.6 * mean_price AS unit_cost, mean_price - unit_cost AS unit_margin
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS id_marca) LEFT JOIN {shelf_prices} USING (id_marca)
GROUP BY id_marca
