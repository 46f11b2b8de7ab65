WITH cases AS (
    SELECT * EXCLUDE (endpoint), 2 AS model_version, cluster AS cluster_no
    FROM {unpack_scoring_requests}
    WHERE endpoint = 'price'
)
SELECT request_id, instance_no, id, cluster, id_marca, estimate AS precios FROM {estimates_of_cases}
