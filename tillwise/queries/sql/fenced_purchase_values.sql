WITH cells AS {measured_purchase_values}
SELECT id, column_name, value, q25, q50, q75,
       q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence,
       CASE WHEN low_fence - value > 1e-9 THEN 'low' WHEN value - high_fence > 1e-9 THEN 'high' END AS side
FROM cells JOIN {description_of_cells} USING (column_name)
