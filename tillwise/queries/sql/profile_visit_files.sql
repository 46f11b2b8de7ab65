WITH visits AS MATERIALIZED {load_visit_files}
SELECT * FROM {customer_profile}
