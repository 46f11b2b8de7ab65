WITH charts AS {paid_and_predicted_prices}
SELECT chart.cluster, chart.id_marca, chart.series, bin_no, bin_start, bin_end, count(*) AS n
FROM {bins_of_charts}
GROUP BY ALL
