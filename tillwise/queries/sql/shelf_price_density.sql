WITH charts AS (
    SELECT struct_pack(id_marca, population) AS chart, value
    FROM (SELECT *, unnest(if(incidencia_compra = 1, ['all', 'purchases'], ['all'])) AS population FROM {shelf_prices})
    WHERE value IS NOT NULL
)
SELECT chart.id_marca, chart.population, point_no, x, density FROM {densities_of_charts}
