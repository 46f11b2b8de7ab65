WITH cells AS (SELECT * FROM {customer_values} JOIN {segment_features} USING (feature))
SELECT * FROM {scaling_of_cells}
