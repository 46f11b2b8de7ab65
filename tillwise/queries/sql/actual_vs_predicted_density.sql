WITH charts AS {paid_and_predicted_prices}
SELECT chart.cluster, chart.id_marca, chart.series, point_no, x, density FROM {densities_of_charts}
