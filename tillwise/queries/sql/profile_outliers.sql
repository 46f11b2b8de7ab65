SELECT id, column_name, value AS observed, side, if(side = 'low', low_fence, high_fence) AS fence
FROM {fenced_purchase_values}
WHERE side IS NOT NULL
