WITH charts AS {charted_purchase_values}
SELECT chart AS column_name, point_no, x, density FROM {densities_of_charts}
