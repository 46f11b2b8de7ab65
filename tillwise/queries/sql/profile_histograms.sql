WITH charts AS {charted_purchase_values}
SELECT chart AS column_name, bin_no, bin_start, bin_end, count(*) AS n FROM {bins_of_charts} GROUP BY ALL
