WITH cells AS (SELECT * FROM {purchase_values} JOIN {segment_features} ON column_name = feature)
SELECT * FROM {description_of_cells}
