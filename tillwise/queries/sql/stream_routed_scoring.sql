WITH cases AS (
    SELECT * EXCLUDE (endpoint), 2 AS model_version, cluster AS cluster_no
    FROM {segmented_requests}
    WHERE endpoint = 'routed'
)
SELECT request_id, instance_no, id, cluster, id_marca, estimate AS precio FROM {estimates_of_cases}
