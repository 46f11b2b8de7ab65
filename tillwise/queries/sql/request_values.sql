SELECT struct_pack(request_id, instance_no) AS subject, endpoint, feature, value
FROM (SELECT * EXCLUDE (id, id_marca, ultima_marca_comprada, id_marca_mode, cluster) FROM {unpack_scoring_requests})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (request_id, instance_no, endpoint))))
