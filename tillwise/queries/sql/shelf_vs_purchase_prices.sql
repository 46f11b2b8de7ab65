WITH charts AS (SELECT id_marca AS chart, value, incidencia_compra FROM {shelf_prices} WHERE value IS NOT NULL)
SELECT chart AS id_marca, population, bin_no, bin_start, bin_end, count(*) AS n
FROM (SELECT *, unnest(if(incidencia_compra = 1, ['all', 'purchases'], ['all'])) AS population FROM {bins_of_charts})
GROUP BY ALL
