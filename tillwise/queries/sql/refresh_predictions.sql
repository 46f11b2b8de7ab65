WITH merged AS {merge_visit_feed}
SELECT *, id IN {touched_customers} AS touched
FROM (WITH visits AS (SELECT * FROM merged) SELECT * FROM {predict_workflow})
